"""SentencePiece encoding using a lookup table of the corpus's distinct chunks, and decoding.

Each distinct chunk (a word with its leading markers) is encoded once, and its token ids are joined
back to every occurrence. The join is split by frequency to avoid skew. The most frequent chunks are
broadcast, up to a fixed byte budget, so a frequent word is never a shuffle key. The rest are joined
to the table on chunk content. Texts are never shuffled: each document is represented by an
`outline` array, which holds a broadcast table index for each position, or `GAP` for a lookup miss.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    lit,
    log2,
    octet_length,
    sort_array,
    struct,
)
from xxhash import xxh32_intdigest

from railspark.llm.piece_model import PieceModel, broadcast_model
from railspark.llm.text import doc_id, text_hash, text_or_empty
from railspark.llm.workers import Batches, map_batches
from railspark.plans.checkpoints import pin, releasing_shuffles, temporary_pins
from railspark.plans.joins import hint_shuffle

BROADCAST_BYTES = 32 << 20
GAP = -1

Model = Callable[[], PieceModel]

_DOCUMENT_KEY = ["text_hash", "doc_id"]
_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"


def encode_documents(
    docs: DataFrame,
    model: str | None = None,
    add_end: bool = True,
    decode: bool = False,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Encode each row's full text with the `model` file, returning `doc_id` and token `ids`.

    The ids match SentencePiece's output without sampling or a BOS token. The EOS token is appended
    if `add_end` is set; null or empty text produces no other tokens. Texts may be any length.
    Duplicate rows and rows with shared or null ids each produce their own output row, and empty
    input gives empty output. Other columns are not read. `broadcast_bytes` affects only the query
    plan. If `decode` is set, the same pass adds the `text` that `decode_documents` would return.
    """
    spark = docs.sparkSession
    get_model = broadcast_model(spark, model)
    texts = docs.select(
        text_hash(), doc_id(), text_or_empty().cast("binary").alias("text")
    )
    with temporary_pins(spark) as keep, releasing_shuffles(spark):
        table = pin(_build_chunk_table(texts, get_model))
        frequent = spark.sparkContext.broadcast(
            _select_frequent_chunks(table, broadcast_bytes)
        )
        gap_ids = keep(_lookup_gap_ids(texts, table, frequent, get_model))

    def add_chunk_indices(batches: Batches) -> Batches:
        for doc_keys, _, indices, offsets in _index_chunks(
            batches, frequent.value, get_model()
        ):
            chunk_indices = pa.ListArray.from_arrays(offsets.astype(np.int32), indices)
            yield doc_keys.append_column("outline", chunk_indices)

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            ids = _assemble_token_ids(
                batch["outline"],
                batch["fillings"],
                frequent.value,
                get_model(),
                add_end,
            )
            encoded = batch.select(["doc_id"]).append_column("ids", ids)
            yield (
                encoded.append_column("text", get_model().decode(ids))
                if decode
                else encoded
            )

    join_key = struct(*_DOCUMENT_KEY).alias("key")
    joined = (
        map_batches(
            texts, add_chunk_indices, "text_hash long, doc_id long, outline array<int>"
        )
        .select(join_key, "outline")
        .join(hint_shuffle(gap_ids.select(join_key, "fillings")), "key", "left")
        .select("key.doc_id", "outline", "fillings")
    )
    return map_batches(
        joined, encode_batches, _DECODED_SCHEMA if decode else _ENCODED_SCHEMA
    )


def decode_documents(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """Decode each row's token ids, returning `doc_id`, `ids` and `text`.

    EOS tokens are ignored, so a document with no other tokens decodes to an empty string. The text
    is null if `ids` is null or contains a null or out-of-vocabulary id. Rows are decoded
    independently, without a shuffle.
    """
    get_model = broadcast_model(encoded.sparkSession, model)

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "text", get_model().decode(get_model().decodable(batch["ids"]))
            )

    return map_batches(
        encoded.select(doc_id(), col("ids").cast("array<int>")), decode, _DECODED_SCHEMA
    )


def build_chunk_table(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Return each distinct UTF-8 `chunk` with its occurrence count (`uses`) and token `ids`.

    Ids are packed as little-endian unsigned integers: 16-bit if the vocabulary fits, else 32-bit.
    """
    texts = docs.select(text_or_empty().cast("binary").alias("text"))
    return _build_chunk_table(texts, broadcast_model(docs.sparkSession, model))


class _FrequentChunks:
    """Array-backed lookup table of `chunks` and `ids`, with `ENTRY_BYTES` of overhead per entry."""

    ENTRY_BYTES = 16

    def __init__(self, chunks: pa.BinaryArray, ids: pa.BinaryArray):
        self.chunks, self.ids = chunks, ids
        hashes = _hashes(chunks)
        self._by_hash = np.argsort(hashes, kind="stable").astype(np.int32)
        self._hashes = hashes[self._by_hash]

    def numbers(self, chunks: pa.BinaryArray) -> np.ndarray:
        """Return each chunk's index, or `GAP` if absent or its hash collides with an earlier one."""
        if not len(self.chunks):
            return np.full(len(chunks), GAP, np.int32)
        indices = self._by_hash.take(
            np.searchsorted(self._hashes, _hashes(chunks)), mode="clip"
        )
        is_equal = pc.equal(self.chunks.take(indices), chunks).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_equal, indices, GAP)


def _build_chunk_table(texts: DataFrame, get_model: Model) -> DataFrame:
    def count_chunks(batches: Batches) -> Batches:
        for batch in batches:
            chunks, _ = get_model().cut(batch["text"])
            counts = np.bincount(chunks.indices.to_numpy())
            yield pa.record_batch({"chunk": chunks.dictionary, "uses": counts})

    def encode_chunks(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column("ids", get_model().segment(batch["chunk"]))

    partial_counts = map_batches(
        texts.select("text"), count_chunks, "chunk binary, uses long"
    )
    chunk_counts = partial_counts.groupBy("chunk").agg(F.sum("uses").alias("uses"))
    return map_batches(
        chunk_counts, encode_chunks, "chunk binary, uses long, ids binary"
    )


def _select_frequent_chunks(table: DataFrame, max_bytes: int) -> _FrequentChunks:
    """Select the chunks with the most occurrences per byte, up to `max_bytes` in total.

    The threshold comes from a histogram with eight bins per doubling, so it has under 1,000 rows.
    """
    size = (
        octet_length("chunk").cast("long")
        + octet_length("ids")
        + _FrequentChunks.ENTRY_BYTES
    )
    score = floor(8 * log2(col("uses") / size))
    is_selected = lit(False)
    for bin_score, bin_bytes in sorted(
        table.groupBy(score).agg(F.sum(size)).collect(), reverse=True
    ):
        max_bytes -= bin_bytes
        if max_bytes < 0:
            break
        is_selected = score >= bin_score
    # Give frequent chunks small indices so that the `outline` arrays compress well.
    rows = table.filter(is_selected).toArrow().sort_by([("uses", "descending")])
    return _FrequentChunks(rows["chunk"].combine_chunks(), rows["ids"].combine_chunks())


def _lookup_gap_ids(
    texts: DataFrame, table: DataFrame, frequent: Broadcast, get_model: Model
) -> DataFrame:
    """Look up token ids for chunks that miss the broadcast table.

    Returns one row per affected document, with the ids ordered by position in `fillings`.
    """

    def list_gaps(batches: Batches) -> Batches:
        for doc_keys, chunks, indices, offsets in _index_chunks(
            batches, frequent.value, get_model()
        ):
            gaps = np.flatnonzero(indices == GAP)
            rows = np.searchsorted(offsets, gaps, "right") - 1
            positions = doc_keys.take(rows).append_column(
                "position", pa.array(gaps - offsets[rows])
            )
            yield positions.append_column(
                "chunk", chunks.take(gaps).dictionary_decode()
            )

    gaps = map_batches(
        texts, list_gaps, "text_hash long, doc_id long, position long, chunk binary"
    )
    # Materialise the join to release its shuffle files. It spreads each document's gaps across all
    # tasks, so map-side aggregation would not help before repartitioning by document.
    joined = pin(
        gaps.join(hint_shuffle(table), "chunk").select(
            *_DOCUMENT_KEY, "position", "ids"
        )
    )
    ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
    return (
        joined.repartition(*_DOCUMENT_KEY)
        .groupBy(*_DOCUMENT_KEY)
        .agg(ordered_ids.alias("fillings"))
    )


def _index_chunks(
    batches: Batches, frequent: _FrequentChunks, model: PieceModel
) -> Iterator[tuple[pa.RecordBatch, pa.DictionaryArray, np.ndarray, np.ndarray]]:
    """Yield each batch's document keys, chunks, lookup indices (or `GAP`) and document offsets."""
    for batch in batches:
        chunks, offsets = model.cut(batch["text"])
        indices = frequent.numbers(chunks.dictionary)[chunks.indices.to_numpy()]
        yield batch.select(_DOCUMENT_KEY), chunks, indices, offsets


def _assemble_token_ids(
    chunk_indices: pa.ListArray,
    gap_ids: pa.ListArray,
    frequent: _FrequentChunks,
    model: PieceModel,
    add_end: bool,
) -> pa.ListArray:
    """Concatenate each document's token ids from the broadcast table and `gap_ids`, in order."""
    indices = chunk_indices.flatten().to_numpy().copy()
    gaps = np.flatnonzero(indices == GAP)
    indices[gaps] = len(frequent.ids) + np.arange(len(gaps))
    packed = pa.concat_arrays([frequent.ids, gap_ids.flatten()]).take(indices)
    _, byte_offsets, data = packed.buffers()
    doc_offsets = np.cumsum([0, *chunk_indices.value_lengths().to_numpy()])
    token_offsets = (
        np.frombuffer(byte_offsets, np.int32, len(packed) + 1)[doc_offsets]
        // model.id_type.itemsize
    )
    ids = np.frombuffer(data, model.id_type, token_offsets[-1]).astype(np.int32)
    if add_end:
        ids = np.insert(ids, token_offsets[1:], model.end_id)
        token_offsets = token_offsets + np.arange(len(token_offsets), dtype=np.int32)
    return pa.ListArray.from_arrays(token_offsets, ids)


def _hashes(chunks: pa.BinaryArray) -> np.ndarray:
    values = chunks.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh32_intdigest, values), np.uint32, len(values))
