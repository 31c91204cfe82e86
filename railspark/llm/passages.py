"""Deduplicate passages across documents using a sparse suffix array.

Only suffixes at minimiser positions (about one in twenty) are indexed, and only if their first
n-gram is also a minimiser in another document. The suffixes are deduplicated and sorted within each
bucket, then matches between neighbours are extended in both directions (see `suffixes`). A bucket
too large for one task is split using more of the words around its n-gram and sorted in parts.
The result is exact: it covers every window of `min_words` words that two documents share.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    unhex,
    xxhash64,
)

from railspark.llm.suffixes import find_shared_windows, compute_minimisers
from railspark.llm.text import WORD_PATTERN, doc_id, text_hash, text_or_empty
from railspark.llm.workers import Batches, map_batches, map_rows
from railspark.plans.checkpoints import pin, releasing_shuffles, temporary_pins
from railspark.plans.groups import Groups
from railspark.plans.joins import salted_join, hint_shuffle

MIN_WORDS = 50
GRAM_WORDS = 10
# Maximum distinct contexts per bucket in a task, and the approximate number sorted at once.
BUCKET_ROWS = 500
BLOCK_ROWS = 10_000
# Maximum number of parts per context when a bucket is split.
SPLIT = 7
NULL_ID_SENTINEL = -(1 << 63)

MATCH_SCHEMA = "entry binary, first_window long, last_window long, first_owner long"
RANGES = "array<struct<start long, end long>>"

_WORD = re.compile(f"({WORD_PATTERN})")


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    gram_words: int = GRAM_WORDS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Remove each repeated passage from all documents except the one with the smallest id.

    Returns one row per input row, with `doc_id`, the `repeated` and `removed` passages as code
    point ranges, their word counts, and the remaining `text`.

    A passage is repeated if another document has the same `min_words` or more consecutive words,
    ignoring whitespace. Repeats within a document do not count, and rows that share an id are
    treated as one document. Null ids sort first. Null text is treated as empty, and texts are
    searched in full regardless of length.
    """
    if not 0 < gram_words <= min_words:
        raise ValueError("gram_words must be from 1 to min_words")
    owner = coalesce(doc_id(), lit(NULL_ID_SENTINEL)).alias("owner")
    rows = docs.select(doc_id(), owner, text_hash(), text_or_empty().alias("text"))
    with temporary_pins(docs.sparkSession) as keep, releasing_shuffles(
        docs.sparkSession
    ):
        windows = keep(_find_shared_windows(rows, min_words, gram_words, bucket_rows))

    def remove_passages(
        document_id: int | None, text: str, runs: list[dict] | None
    ) -> list[tuple]:
        if not runs:
            return [(document_id, [], [], 0, 0, text)]
        offsets = np.cumsum([len(part) for part in _WORD.split(text)]).tolist()
        repeated = _merge_runs(runs, min_words)
        removed = _merge_runs([run for run in runs if run["is_later"]], min_words)
        repeated_spans, removed_spans = (
            [(offsets[2 * start], offsets[2 * end - 1]) for start, end in ranges]
            for ranges in (repeated, removed)
        )
        word_counts = (
            sum(end - start for start, end in ranges) for ranges in (repeated, removed)
        )
        bounds = [0, *(offset for span in removed_spans for offset in span), len(text)]
        cleaned = "".join(
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )
        return [(document_id, repeated_spans, removed_spans, *word_counts, cleaned)]

    rows_with_runs = rows.join(hint_shuffle(windows), ["owner", "text_hash"], "left")
    return map_rows(
        rows_with_runs.select("doc_id", "text", "runs"),
        remove_passages,
        f"""doc_id long, repeated {RANGES}, removed {RANGES},
            n_repeated_words long, n_removed_words long, text string""",
    )


def _find_shared_windows(
    rows: DataFrame, min_words: int, gram_words: int, bucket_rows: int
) -> DataFrame:
    """Return each affected document's `runs` of shared window start positions.

    A run is flagged `is_later` if it also occurs in a document with a smaller id.
    """
    shared_grams = _find_shared_grams(rows, min_words, gram_words)
    contexts = pin(_extract_contexts(rows, shared_grams, min_words, gram_words))
    with_owner_range = contexts.withColumns(
        {"lowest": col("owner"), "highest": col("owner")}
    )
    n_leads = min_words - gram_words + 1
    matches = _match_contexts(
        with_owner_range, min_words, n_leads, n_leads, bucket_rows
    )
    occurrences = contexts.select("entry", "owner", "text_hash", "starts")
    run = struct(
        (col("start") + col("first_window")).alias("first"),
        (col("start") + col("last_window")).alias("last"),
        (col("owner") > col("first_owner")).alias("is_later"),
    )
    return (
        salted_join(
            occurrences,
            matches,
            ["entry"],
            spread_by=["owner", "text_hash"],
            how="inner",
        )
        .select("owner", "text_hash", "starts", inline("matches"))
        .withColumn("start", explode("starts"))
        .groupBy("owner", "text_hash")
        .agg(collect_set(run).alias("runs"))
    )


def _find_shared_grams(rows: DataFrame, min_words: int, gram_words: int) -> DataFrame:
    """Return each `text_key` with the minimiser `grams` it shares with another row."""

    def extract_grams(text_key: int, text: bytes) -> Iterator[tuple]:
        if len(words := text.split()) >= min_words:
            yield text_key, np.unique(
                compute_minimisers(words, min_words, gram_words).grams
            )

    texts = rows.select(_text_key(), col("text").cast("binary"))
    minimisers = pin(map_rows(texts, extract_grams, "text_key long, grams array<long>"))
    minimisers = minimisers.select("text_key", explode("grams").alias("gram"))
    shared_grams = pin(
        minimisers.groupBy("gram").count().filter(col("count") > 1).select("gram")
    )
    return (
        salted_join(
            minimisers, shared_grams, ["gram"], spread_by=["text_key"], how="inner"
        )
        .groupBy("text_key")
        .agg(collect_set("gram").alias("grams"))
    )


def _extract_contexts(
    rows: DataFrame, shared_grams: DataFrame, min_words: int, gram_words: int
) -> DataFrame:
    """Return each document's distinct contexts around shared n-grams, with their `starts`."""

    def extract(
        owner: int, content_hash: int, text: bytes, grams: list[int]
    ) -> Iterator[tuple]:
        words = text.split()
        gram_set = set(grams)
        starts_by_suffix = {}
        if len(words) < min_words:
            return
        minimisers = compute_minimisers(words, min_words, gram_words)
        for gram, position, first, last in zip(
            *(column.tolist() for column in minimisers)
        ):
            if gram in gram_set:
                context = b" ".join(words[first : last + min_words])
                starts_by_suffix.setdefault(
                    (gram, position - first, context), []
                ).append(first)
        for suffix, starts in starts_by_suffix.items():
            yield owner, content_hash, *suffix, starts

    candidates = rows.withColumn("text_key", _text_key()).join(
        hint_shuffle(shared_grams), "text_key"
    )
    return map_rows(
        candidates.select("owner", "text_hash", col("text").cast("binary"), "grams"),
        extract,
        "owner long, text_hash long, gram long, lead long, context binary, starts array<int>",
    ).withColumn("entry", _entry())


def _match_contexts(
    contexts: DataFrame, min_words: int, n_leads: int, span: int, bucket_rows: int
) -> DataFrame:
    """Return each distinct context's `entry` key and its runs of shared windows as `matches`.

    A window's lead is the number of words before its minimiser. There are `n_leads` possible
    values, and each bucket covers a range of width `span`. Contexts in a hot bucket are split
    recursively into parts with a narrower span. Their windows have more words in common, and those
    words form the new bucket key. At a span of one, each bucket is a single window, so the
    recursion always terminates.
    """
    entries = pin(
        contexts.groupBy("gram", "lead", "context").agg(
            F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
        )
    )

    def split_and_match(hot_entries: DataFrame) -> DataFrame:
        next_span = -(-span // SPLIT)
        parts = pin(_split_contexts(hot_entries, min_words, n_leads, next_span))
        part_matches = _match_contexts(
            parts, min_words, n_leads, next_span, bucket_rows
        )
        part_offsets = parts.select("entry", "whole", "shift")
        bounds = [
            (col(c) + col("shift")).alias(c) for c in ("first_window", "last_window")
        ]
        return (
            salted_join(
                part_offsets, part_matches, ["entry"], spread_by=["whole"], how="inner"
            )
            .select(col("whole").alias("entry"), "shift", inline("matches"))
            .select("entry", *bounds, "first_owner")
        )

    match_directly = partial(_match_neighbours, min_words=min_words)
    if span == 1:
        matches = match_directly(entries)
    else:
        matches = Groups(entries, "gram", limit=bucket_rows).apply(
            entries, match_directly, split_and_match
        )
    run = struct("first_window", "last_window", "first_owner")
    return pin(matches.groupBy("entry").agg(collect_list(run).alias("matches")))


def _split_contexts(
    entries: DataFrame, min_words: int, n_leads: int, span: int
) -> DataFrame:
    """Split each context by grouping its windows into lead ranges of width `span`."""
    lead = col("lead")
    range_min = col("lowest_lead")
    last_lead = lead - (size("words") - min_words)
    range_max = least(range_min + span, lit(n_leads)) - 1
    part_lead = least(range_max, lead)
    part_last_lead = greatest(range_min, last_lead)

    def slice_words(start_lead: Column, count: Column) -> Column:
        words = F.slice("words", (lead - start_lead + 1).cast("int"), count.cast("int"))
        return concat_ws(" ", words).cast("binary")

    range_starts = sequence(last_lead - last_lead % span, lead, lit(span).cast("long"))
    return (
        entries.withColumn("whole", _entry())
        .withColumn("words", split(col("context").cast("string"), " "))
        .withColumn("lowest_lead", explode(range_starts))
        .select(
            *["whole", "lowest", "highest"],
            (lead - part_lead).alias("shift"),
            xxhash64(
                range_min, slice_words(range_min, min_words - (range_max - range_min))
            ).alias("gram"),
            part_lead.alias("lead"),
            slice_words(part_lead, min_words + part_lead - part_last_lead).alias(
                "context"
            ),
        )
        .withColumn("entry", _entry())
    )


def _match_neighbours(entries: DataFrame, min_words: int) -> DataFrame:
    """Find each entry's runs of shared windows, processing sorted blocks of complete buckets."""

    def match_batches(batches: Batches) -> Batches:
        for block in _rebatch_by_bucket(batches, BLOCK_ROWS):
            columns = (block[name].to_numpy() for name in ("lead", "lowest", "highest"))
            rows, starts, owners = find_shared_windows(
                block["context"], *columns, min_words
            )
            if len(rows):
                same_run = (
                    (np.diff(rows) == 0)
                    & (np.diff(starts) == 1)
                    & (np.diff(owners) == 0)
                )
                is_first = np.append(True, ~same_run)
                is_last = np.append(~same_run, True)
                yield pa.record_batch(
                    {
                        "entry": block["entry"].take(rows[is_first]),
                        "first_window": starts[is_first],
                        "last_window": starts[is_last],
                        "first_owner": owners[is_first],
                    }
                )

    buckets = entries.repartition("gram").sortWithinPartitions("gram")
    return map_batches(
        buckets.withColumn("entry", _entry()), match_batches, MATCH_SCHEMA
    )


def _rebatch_by_bucket(batches: Batches, block_rows: int) -> Batches:
    """Rebatch rows sorted by gram into blocks of about `block_rows` without splitting a bucket."""
    block = None
    for batch in batches:
        block = batch if block is None else pa.concat_batches([block, batch])
        if block.num_rows >= block_rows:
            grams = block["gram"].to_numpy()
            if last_bucket_start := int(np.searchsorted(grams, grams[-1])):
                yield block.slice(0, last_bucket_start)
                block = block.slice(last_bucket_start)
    if block is not None:
        yield block


def _merge_runs(runs: list[dict], min_words: int) -> list[list[int]]:
    """Merge runs of windows into disjoint word ranges."""
    ranges = []
    for start, end in sorted((run["first"], run["last"] + min_words) for run in runs):
        if ranges and start <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], end)
        else:
            ranges.append([start, end])
    return ranges


def _text_key() -> Column:
    """Return a join key that distinguishes rows sharing an id. Collisions only add candidates."""
    return xxhash64("owner", "text_hash").alias("text_key")


def _entry() -> Column:
    """Return a context's key: a hash of its words, which also determine its gram and lead."""
    return _digest(col("context"))


def _digest(words: Column) -> Column:
    return unhex(substring(sha2(words, 256), 1, 32))
