"""Bin-pack documents into training sequences using large-item matching and best-fit decreasing.

A sequence fits at most two pieces longer than a third of its capacity, so these are paired
greedily. Smaller pieces are then placed, longest first, in the smallest gap that fits them. Pieces
of equal length are interchangeable, so the plan for the whole corpus is computed from the length
histogram, which has at most `capacity` rows. Each piece's position is then derived from its rank.
"""

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)

from railspark.llm.text import doc_id, text_hash, text_or_empty
from railspark.llm.tokens import broadcast_encoder
from railspark.llm.workers import Batches, make_batch_builder, map_batches
from railspark.plans.checkpoints import pin
from railspark.plans.joins import hint_shuffle
from railspark.plans.numbering import number_rows

PIECE_SCHEMA = """
    doc_id long, text_hash long, piece int, start long, length long, ids_crc32 long, ids binary"""


class PlacementRun(NamedTuple):
    """Assigns `pieces` pieces of one `length`, ranked from `first_rank`, to consecutive sequences.

    Each sequence from `first_sequence` on holds `per_sequence` pieces, starting at `first_offset`.
    """

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer: str | None = None,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence.

    Returns `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id` and `offset` per piece.

    A document is encoded as its token ids followed by `end_id`, so a null or empty text has one id.
    Only documents longer than `capacity` are split: the first piece holds the remainder and the
    rest are full length. Duplicate rows and rows with a null id are all packed. Pieces of equal
    length are placed in `doc_id` order.

    With `keep_ids`, the `ids` column holds each piece as little-endian uint32 values for
    `build_sequences`. The texts are then tokenized twice, which is cheaper than storing and sorting
    all token ids while computing the placement.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)
    build_batch = make_batch_builder(PIECE_SCHEMA)
    texts = docs.select(doc_id(), text_hash(), text_or_empty().alias("text"))

    def build_pieces(with_ids: bool) -> DataFrame:
        def split_document(
            document_id: int | None, doc_hash: int, ids: np.ndarray
        ) -> Iterator[tuple]:
            ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
                content = ids[start:end].tobytes()
                metadata = document_id, doc_hash, piece_index, start, end - start
                yield *metadata, zlib.crc32(content), content if with_ids else None

        def encode_batches(batches: Batches) -> Batches:
            for batch in batches:
                ids, ends = encoder().encode(batch["text"], end_id)
                keys = (batch[name].to_pylist() for name in ("doc_id", "text_hash"))
                documents = zip(*keys, np.split(ids, ends[:-1]), strict=True)
                yield build_batch(
                    [
                        piece
                        for document in documents
                        for piece in split_document(*document)
                    ]
                )

        return map_batches(texts, encode_batches, PIECE_SCHEMA)

    placements = place_pieces(pin(build_pieces(with_ids=False).drop("ids")), capacity)
    if keep_ids:
        join_key = struct("doc_id", "text_hash", "piece").alias("key")
        contents = (
            build_pieces(with_ids=True).select(join_key, "ids").dropDuplicates(["key"])
        )
        placements = placements.withColumn("key", join_key).join(
            hint_shuffle(contents), "key"
        )
    return placements.drop("key", "text_hash")


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to a materialized DataFrame of pieces."""
    runs = plan_runs(dict(pieces.groupBy("length").count().collect()), capacity)
    columns = np.array(runs, np.int64).reshape(-1, len(PlacementRun._fields)).T
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), PlacementRun._fields)
    )

    ranked = number_rows(
        pieces, ["length", "doc_id", "piece", "ids_crc32"], "rank", first=0
    )
    index_in_run = col("rank") - col("first_rank")
    return (
        ranked.join(broadcast(plan), "length")
        .filter((index_in_run >= 0) & (index_in_run < col("pieces")))
        .select(
            *pieces.columns,
            expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
                "sequence_id"
            ),
            (
                col("first_offset") + index_in_run % col("per_sequence") * col("length")
            ).alias("offset"),
        )
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def plan_runs(histogram: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Plan the placement of `histogram[length]` pieces of each length, ranked shortest first.

    Sequences with the same layout are processed as a group. Each length adds at most three groups,
    and a sequence holds fewer than sqrt(2 * capacity) distinct lengths. Regardless of the counts,
    this gives at most 3 * capacity * sqrt(2 * capacity) runs, and in practice a few per length.
    """
    layout = _Layout(histogram, capacity)
    remaining = Counter(histogram)
    large_lengths = sorted(length for length in histogram if 3 * length > capacity)
    while large_lengths:
        length = large_lengths[-1]
        candidates = large_lengths[: bisect_left(large_lengths, capacity - length + 1)]
        if candidates[-1:] == [length] and remaining[length] < 2:
            candidates.pop()
        pattern = Counter([length, *candidates[-1:]])
        num_sequences = min(
            remaining[size] // per_sequence for size, per_sequence in pattern.items()
        )
        group = layout.open(num_sequences)
        for size, per_sequence in pattern.items():
            group = layout.fill(group, size, per_sequence)
            remaining[size] -= num_sequences * per_sequence
            if not remaining[size]:
                large_lengths.remove(size)
        layout.offer(group)

    for length, count in sorted((+remaining).items(), reverse=True):
        while count:
            group = layout.tightest(length) or layout.open(
                -(-count // (capacity // length))
            )
            per_sequence = min(group.gap // length, count)
            num_used = min(group.sequences, count // per_sequence)
            layout.offer(
                _SequenceGroup(
                    group.gap, group.first + num_used, group.sequences - num_used
                )
            )
            layout.offer(
                layout.fill(group._replace(sequences=num_used), length, per_sequence)
            )
            count -= num_used * per_sequence
    return layout.runs


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same layout of piece lengths."""

    gap: int
    first: int
    sequences: int


class _Layout:
    """Tracks the planned runs and the sequence groups with free capacity, sorted by `gap`."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.runs: list[PlacementRun] = []
        self._capacity = capacity
        self._sequences = 0
        self._with_room: list[_SequenceGroup] = []
        self._next_rank, running_count = {}, 0
        for length, count in sorted(histogram.items()):
            self._next_rank[length], running_count = (
                running_count,
                running_count + count,
            )

    def open(self, num_sequences: int) -> _SequenceGroup:
        self._sequences += num_sequences
        return _SequenceGroup(
            self._capacity, self._sequences - num_sequences, num_sequences
        )

    def fill(
        self, group: _SequenceGroup, length: int, per_sequence: int
    ) -> _SequenceGroup:
        num_pieces = group.sequences * per_sequence
        offset = self._capacity - group.gap
        self.runs.append(
            PlacementRun(
                length,
                self._next_rank[length],
                num_pieces,
                per_sequence,
                group.first,
                offset,
            )
        )
        self._next_rank[length] += num_pieces
        return group._replace(gap=group.gap - length * per_sequence)

    def offer(self, group: _SequenceGroup) -> None:
        if group.gap and group.sequences:
            insort(self._with_room, group)

    def tightest(self, length: int) -> _SequenceGroup | None:
        index = bisect_left(self._with_room, (length,))
        return self._with_room.pop(index) if index < len(self._with_room) else None
