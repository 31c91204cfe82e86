"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the table directory. Its result is
checkpointed to Parquet, so losing an executor recomputes at most part of one stage. All stages but
the last preserve their input columns, including extra ones, and all stages support empty input.
Every stage processes the full text without truncation.

    spark-submit corpus_pipeline.py <folder of tables> <new folder for the sequences>
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from railspark import build_session
from railspark.llm import exact_dedup, language, mixing, packing, queries, simhash
from railspark.plans.checkpoints import temporary_pins


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language dictionaries on the labelled rows and drop unidentified documents.

    Drops null texts, texts without letters, and texts whose top language has too small a margin.
    `lang` is used only for training. If no row is labelled, all texts with a letter are kept.
    """
    return language.drop_unidentified(docs, language.train_dictionaries(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the row with the smallest id per cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice, preserving its id, to reach the target source mix.

    Null is treated as a separate source, and rows without words are excluded.
    """
    return mixing.mix_sources(
        docs, queries.SOURCE_WEIGHTS, queries.MIX_BUDGET, queries.MAX_COPIES
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeats, and pack each chunk's token ids into a sequence."""
    return packing.pack_documents(
        docs, queries.SEQUENCE_TOKENS, queries.SEQUENCE_END_ID
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the packed chunks with their token ids.

    The result is available until the application exits. To persist it, pass a new directory as
    `output`: one Parquet row is written per training sequence (see `packing.build_sequences`).
    """
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with temporary_pins(spark) as checkpoint:
            docs = checkpoint(stage(spark, docs, sf_dir))
    if output:
        packing.build_sequences(docs).write.parquet(output)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
