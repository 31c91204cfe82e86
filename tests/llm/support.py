"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    """key row rank rest copies kept digest salt size place owner host count verdict
    text_hash fingerprint length ids template _key _salt block chunk code error outline position
    values whitened""".split()
)
SYLLABLES = {
    "aa": "ka mi to ra nu shi ko ya".split(),
    "bb": "berg lich ung ver sch ein keit auf".split(),
    "cc": "eau tion ère qué oux ment ill è".split(),
}


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a null-padded (doc_id, text, lang, source) DataFrame, plus conflicting columns."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(num_partitions)
    )


def embeddings(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a null-padded (vec_id, embedding, label) DataFrame, plus conflicting columns."""
    table = pa.Table.from_pylist(
        [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows], EMBEDDING_SCHEMA
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(num_partitions)
    )


def make_invalid_vectors(dimensions: int, first_id: int = -100) -> list[tuple]:
    """Return rows whose vectors are null, empty, too short, or have a null or non-finite value."""
    prefix = [0.5] * (dimensions - 1)
    invalid = [
        [*prefix, value] for value in (None, float("nan"), float("inf"), float("-inf"))
    ]
    return list(enumerate([None, [], prefix, *invalid], first_id))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.`name"]}
    )


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate text in a synthetic language, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return null, blank and long texts, odd whitespace, duplicate rows and IDs, and a null ID."""
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "a b c \x0bd\x1ce 😀 É\x00é",
        generate_text(9001, 30_000),
    ]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 10, generate_text(9002, 60))] * 2,
        (first_id + 11, generate_text(9003, 70)),
        (first_id + 11, generate_text(9004, 80)),
        (None, generate_text(9005, 90)),
    ]
