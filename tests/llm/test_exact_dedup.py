"""Test exact deduplication against a pure-Python reference and DuckDB."""

import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import length

from railspark.llm import exact_dedup, queries
from tests.llm.support import ascii_lower, documents, make_edge_case_rows
from tests.support.tables import assert_same_rows, only, collect_rows

ROWS = [
    *enumerate(
        ["Été", "ÉTÉ", "ÉTé", "été", "abc", "ABC", "abd", "abc ", "İ", "i̇", "K", "k"]
    ),
    *((doc_id, "a Third of all ROWS".swapcase()) for doc_id in range(100, 160)),
    *((doc_id, "a Third of all ROWS") for doc_id in range(200, 260)),
    (None, "ABC"),
    (5, "the other text of id 5"),
    *make_edge_case_rows(),
]


def groups():
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[ascii_lower(text)].append(doc_id)
    return {
        text: (
            doc_ids,
            max((doc_id for doc_id in doc_ids if doc_id is not None), default=None),
        )
        for text, doc_ids in ids_by_text.items()
    }


@pytest.mark.parametrize(
    "digest", [exact_dedup.sha256, length], ids=["sha256", "colliding"]
)
def test_only_equal_texts_are_grouped(spark, like_a_cluster, digest):
    actual = collect_rows(
        exact_dedup.find_exact_duplicates(
            documents(spark, ROWS), digest=digest, salts=3
        )
    )
    expected = [
        {"doc_id": doc_id, "keep_id": keep_id, "group_size": len(doc_ids)}
        for doc_ids, keep_id in groups().values()
        for doc_id in doc_ids
    ]
    assert_same_rows(only(actual, "doc_id", "keep_id", "group_size"), expected)
    retained_ids = Counter(row["doc_id"] for row in actual if row["kept"])
    assert retained_ids == Counter(keep_id for _, keep_id in groups().values())


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    docs = documents(spark, ROWS)
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    actual = Counter(
        (ascii_lower(row["text"]), row["doc_id"]) for row in collect_rows(deduped_df)
    )
    assert actual == Counter((text, keep_id) for text, (_, keep_id) in groups().items())


def test_query_matches_duckdb(spark, corpus):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.duckdb_statement("exact_copies")).fetchall()
    assert sorted(map(tuple, queries.exact_copies(spark, corpus).collect())) == sorted(
        expected
    )


def test_hash_slot_collisions_do_not_drop_unique_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SLOTS", 2)
    assert exact_dedup.drop_exact_duplicates(documents(spark, ROWS)).count() == len(
        groups()
    )


def test_texts_are_partially_aggregated_before_shuffle(
    spark, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    documents(spark, ROWS).write.parquet(f"{tmp_path}/documents")
    shuffle_inputs = []

    def spy_parquet(writer, path, original=DataFrameWriter.parquet):
        nodes = [writer._df._jdf.queryExecution().executedPlan()]
        for node in nodes:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
            if node.nodeName() == "Exchange" and re.search(
                "text#|content#", str(node.output())
            ):
                shuffle_inputs.append(node.child().nodeName())
        original(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    exact_dedup.find_exact_duplicates(spark.read.parquet(f"{tmp_path}/documents"))
    assert len(shuffle_inputs) == 2 and all(
        name.endswith("Aggregate") for name in shuffle_inputs
    )
