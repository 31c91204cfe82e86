"""Store a corpus as a single stream of token ids, compressed with a Re-Pair grammar per shard.

A store consists of two Parquet tables. `shards` has one row per group of consecutive whole
documents, with their ids, their end offsets and the grammar. `index` holds each shard's start offset
in the stream. It is written last, so a store without it is incomplete. Any document or token range
can be read independently.
"""

from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit

from railspark.llm.grammar import Grammar
from railspark.llm.text import doc_id, text_hash, text_or_empty
from railspark.llm.tokens import Encoder, broadcast_encoder
from railspark.llm.workers import Batches, make_batch_builder, map_batches, map_rows
from railspark.plans.groups import Groups, WindowPass, preceding_sum

GRAMMAR_COLUMNS = ["alphabet", "rules", "rule_lengths", "sequence"]
SHARD_SCHEMA = """
    shard long, n_tokens long, first_doc_id long, last_doc_id long,
    doc_ids array<long>, doc_ends array<long>,
    alphabet binary, rules binary, rule_lengths binary, sequence binary
"""
INDEX_SCHEMA = "shard long, n_tokens long, start long"

# Shard rows are large, so keep row groups small enough for readers to skip or fit in memory.
PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
    "parquet.enable.dictionary": "false",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    eos_id: int,
    tokenizer_path: str | None = None,
    tokens_per_shard: int = 1 << 19,
) -> None:
    """Tokenize each document, append `eos_id`, and write the ids in ascending `doc_id` order.

    A shard is closed once it reaches `tokens_per_shard` tokens, so a very long document just
    produces a larger shard. Null text is encoded as `eos_id` alone. Null document ids sort first,
    and rows with the same id are ordered deterministically. `path` must not already contain a store.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    build_batch = make_batch_builder(SHARD_SCHEMA)

    def compress_partition(batches: Batches) -> Batches:
        first_shard_id = TaskContext.get().partitionId() << 32
        shards = _iter_shards(batches, get_encoder(), eos_id, tokens_per_shard)
        for shard_id, (doc_ids, token_arrays) in enumerate(shards, first_shard_id):
            doc_ends = np.cumsum([len(tokens) for tokens in token_arrays]).tolist()
            non_null_ids = [key for key in doc_ids if key is not None] or [None]
            grammar = Grammar.compress(np.concatenate(token_arrays)).to_bytes()
            yield build_batch(
                [
                    (
                        shard_id,
                        doc_ends[-1],
                        non_null_ids[0],
                        non_null_ids[-1],
                        doc_ids,
                        doc_ends,
                        *grammar,
                    )
                ]
            )

    sorted_docs = docs.select(doc_id(), text_or_empty().alias("text"), text_hash())
    sorted_docs = sorted_docs.orderBy("doc_id", "text_hash")
    shards = map_batches(sorted_docs, compress_partition, SHARD_SCHEMA)
    shards.write.options(**PARQUET_OPTIONS).parquet(f"{path}/shards")

    shard_sizes = _read_shards(spark, path).select(
        "shard", "n_tokens", lit(0).alias("stream")
    )
    start_offsets = WindowPass(start=preceding_sum(col("n_tokens")))
    index = Groups(shard_sizes, "stream").accumulate_in_blocks(
        shard_sizes, ["shard"], start_offsets
    )
    index.drop("stream").write.parquet(f"{path}/index")


def read_tokens(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the stream, `n_tokens`, `ids_crc32` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. If `doc_id_range` is given, only documents
    within that inclusive (min, max) range are decoded.
    """

    def decode_shard(
        shard_id: int, doc_ids: list, doc_ends: list[int], *grammar: bytes
    ) -> Iterator[tuple]:
        selected_docs = [
            (key, begin, end)
            for key, begin, end in zip(doc_ids, [0, *doc_ends], doc_ends)
            if doc_id_range is None
            or (key is not None and doc_id_range[0] <= key <= doc_id_range[1])
        ]
        if selected_docs:
            base_offset = selected_docs[0][1]
            ids = Grammar.from_bytes(*grammar).expand(base_offset, selected_docs[-1][2])
            for key, begin, end in selected_docs:
                yield shard_id, key, begin, end - begin, ids[
                    begin - base_offset : end - base_offset
                ].tobytes()

    shards = _read_shards(spark, path)
    if doc_id_range is not None:
        min_id, max_id = doc_id_range
        shards = shards.filter(
            (col("last_doc_id") >= min_id) & (col("first_doc_id") <= max_id)
        )
    decoded = map_rows(
        shards.select("shard", "doc_ids", "doc_ends", *GRAMMAR_COLUMNS),
        decode_shard,
        "shard long, doc_id long, offset long, n_tokens long, ids binary",
    )
    start = (col("start") + col("offset")).alias("start")
    return (
        decoded.withColumn("ids_crc32", crc32("ids"))
        .join(_read_index(spark, path).select("shard", "start"), "shard")
        .select("doc_id", start, "n_tokens", "ids_crc32", "ids")
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read stream offsets [`start`, `stop`) as one (`start`, `ids`) row per overlapping shard."""

    def decode_shard(
        shard_start: int, n_tokens: int, *grammar: bytes
    ) -> Iterator[tuple]:
        begin = max(start, shard_start)
        end = min(stop, shard_start + n_tokens)
        yield begin, Grammar.from_bytes(*grammar).expand(
            begin - shard_start, end - shard_start
        ).tobytes()

    overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
    shard_offsets = _read_index(spark, path).filter(overlaps).select("shard", "start")
    min_shard, max_shard = shard_offsets.agg(F.min("shard"), F.max("shard")).first()
    shards = _read_shards(spark, path).filter(
        col("shard").between(min_shard, max_shard)
    )
    shards_with_offsets = shards.join(shard_offsets, "shard").select(
        "start", "n_tokens", *GRAMMAR_COLUMNS
    )
    return map_rows(shards_with_offsets, decode_shard, "start long, ids binary")


def _iter_shards(
    batches: Batches, encoder: Encoder, eos_id: int, tokens_per_shard: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Yield (document ids, token arrays) for each shard of about `tokens_per_shard` tokens."""
    doc_ids, token_arrays, n_tokens = [], [], 0
    for batch in batches:
        ids, doc_ends = encoder.encode(batch["text"], eos_id)
        for key, tokens in zip(
            batch["doc_id"].to_pylist(), np.split(ids, doc_ends[:-1]), strict=True
        ):
            doc_ids.append(key)
            token_arrays.append(tokens)
            n_tokens += len(tokens)
            if n_tokens >= tokens_per_shard:
                yield doc_ids, token_arrays
                doc_ids, token_arrays, n_tokens = [], [], 0
    if doc_ids:
        yield doc_ids, token_arrays


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")
