"""Register tables, views and functions in the Spark catalog for SQL users.

Unqualified names are created in the session's current database.
"""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def sql_string(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def catalog_name(table: str, database: str | None = None, prefix: str = "shop") -> str:
    """Return a shop table's prefixed catalog name, qualified with `database` if given."""
    return f"`{database}`.{prefix}_{table}" if database else f"{prefix}_{table}"


def register_partitioned_view(
    spark: SparkSession, table: str, query: str, database: str | None
) -> None:
    """Register the `filed_<table>` view from a query for a table's rows and partition dates."""
    description = (
        f"The {table} table with the date that each row is stored under, or null."
    )
    register_view(spark, catalog_name(table, database, "filed"), query, description)


def get_table_description(spark: SparkSession, name: str) -> str | None:
    """Return the description of a table or view, or None if it has none or does not exist."""
    return (
        spark.catalog.getTable(name).description
        if spark.catalog.tableExists(name)
        else None
    )


def get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's properties, or an empty dict if the table does not exist."""
    if not spark.catalog.tableExists(name):
        return {}
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def register_table(
    spark: SparkSession, name: str, schema: str, path: str, description: str
) -> None:
    """Register an external Parquet table. If it exists, only update its location and comment."""
    location = sql_string(path)
    comment = sql_string(description)
    if _resolve_catalog_conflict(spark, name, "EXTERNAL"):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        spark.sql(f"COMMENT ON TABLE {name} IS {comment}")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet COMMENT {comment} LOCATION {location}"
        )


def register_bucketed(
    rows: DataFrame,
    name: str,
    path: str,
    key: str,
    buckets: int,
    properties: Mapping[str, str],
) -> None:
    """Write `rows` to a new `path` as a bucketed external table, one sorted file per bucket."""
    spark = rows.sparkSession
    staging_table = f"{name}_{uuid4().hex}"
    writer = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    writer.saveAsTable(staging_table, "parquet", path=path)
    properties_sql = ", ".join(
        " = ".join(map(sql_string, pair)) for pair in properties.items()
    )
    spark.sql(f"ALTER TABLE {staging_table} SET TBLPROPERTIES ({properties_sql})")
    if _resolve_catalog_conflict(spark, name, "EXTERNAL"):
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {name}")


def register_view(spark: SparkSession, name: str, query: str, description: str) -> None:
    _resolve_catalog_conflict(spark, name, "VIEW")
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} COMMENT {sql_string(description)} AS {query}"
    )


def register_function(
    spark: SparkSession, signature: str, body: str, description: str
) -> None:
    """Create or replace a SQL function. `signature` is its name, parameters and RETURNS clause."""
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {signature} COMMENT {sql_string(description)} RETURN {body}"
    )


def _resolve_catalog_conflict(
    spark: SparkSession, name: str, expected_type: str
) -> bool:
    """Return whether `name` exists as `expected_type`; drop a conflicting view or external table.

    Those are safe to drop because they own no data. A managed table does, so it raises ValueError.
    """
    actual_type = (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )
    if actual_type == "MANAGED":
        raise ValueError(f"{name} already exists as a managed table")
    if actual_type != expected_type and actual_type in ("VIEW", "EXTERNAL"):
        spark.sql(f"DROP {'VIEW' if actual_type == 'VIEW' else 'TABLE'} {name}")
    return actual_type == expected_type
