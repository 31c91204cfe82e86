"""Test that queries with a DuckDB reference statement return the same rows as that statement."""

from importlib import resources

import duckdb
import pytest

from railspark.queries import all_queries, duckdb_statement
from railspark.sources.schemas import SCHEMAS
from tests.support.tables import assert_same_rows

SQL_FOLDER = resources.files("railspark.queries") / "sql"
# Maps query names to SQL files. Materialized and streaming summaries reuse the base query's SQL.
SQL_FILE_BY_QUERY = {file.stem: file.stem for file in sorted(SQL_FOLDER.iterdir())} | {
    "materialize_travel_revenue": "travel_revenue",
    "materialize_popular_connections": "popular_connections",
    "materialize_monthly_sales": "monthly_sales",
    "stream_monthly_sales": "monthly_sales",
}


def assert_matches_sql(spark, folder, query_name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        cursor = connection.execute(duckdb_statement(SQL_FILE_BY_QUERY[query_name]))
        columns = [column[0] for column in cursor.description]
        expected = [dict(zip(columns, row)) for row in cursor.fetchall()]
    result_df = all_queries()[query_name](spark, folder)
    assert result_df.columns == columns
    assert expected, "these tables do not exercise the query"
    assert_same_rows(result_df, expected)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", SQL_FILE_BY_QUERY)
def test_query_matches_sql_on_sample_data(spark, data_dir, name):
    assert_matches_sql(spark, str(data_dir / "sf0.001"), name)


@pytest.mark.parametrize(
    "name", ["hold_funnel", "overlapping_trips", "passenger_transfers"]
)
def test_query_matches_sql_with_hot_keys(spark, messy, hot_keys, name):
    assert_matches_sql(spark, messy, name)
