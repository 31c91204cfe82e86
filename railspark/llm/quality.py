"""Rule-based quality filtering with host-level blocking, using only DataFrame operations.

Each document's metrics are checked against a set of rules. Failures are aggregated per host, and
each host's failure rate is shrunk towards a beta prior fitted to all hosts, so one or two bad pages
cannot block a host. Blocking a host rejects all its documents, including those that passed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
)

from railspark.llm.text import WORD_PATTERN, doc_id, bind_once, text_or_empty, words
from railspark.plans.checkpoints import pin
from railspark.plans.joins import look_up

SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 3

# Bounds on the prior's strength, as a pseudo-count of documents.
MIN_PRIOR_STRENGTH = 4.0
MAX_PRIOR_STRENGTH = 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. The base rules check word count and word repetition."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.25
    max_repeated_line_share: float = 0.5
    mean_word_length: tuple[float, float] = (2.0, 15.0)

    def base_failed(self) -> Column:
        n_words = col("n_words")
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | is_repetitive

    def failed(self) -> Column:
        n_words = col("n_words")
        min_length, max_length = self.mean_word_length
        return (
            self.base_failed()
            | (col("n_symbols") > self.max_symbols_per_word * n_words)
            | (col("n_dup_lines") > self.max_repeated_line_share * col("n_lines"))
            | ~col("word_chars").between(min_length * n_words, max_length * n_words)
        )


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on host failure rates, parameterised by `mean` and `strength` (alpha + beta)."""

    mean: float
    strength: float

    def shrink(self, n_failures: Column, n_documents: Column) -> Column:
        return (n_failures + self.mean * self.strength) / (n_documents + self.strength)


def evaluate_quality_by_host(
    docs: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
    min_relative_pass_rate: float = 0.5,
) -> DataFrame:
    """Return each row's metrics with `base_failed`, `failed`, its host's status and `kept`.

    A host is blocked if its smoothed pass rate is below `min_relative_pass_rate` times the prior
    mean pass rate. A row is kept if it passes every rule and its host is not blocked. Null text has
    zero words and fails. Null hosts are grouped as one host. Duplicate rows are counted separately,
    and long texts are not truncated.
    """
    host = col(host) if isinstance(host, str) else host
    rows = docs.select(
        doc_id(), host.cast("string").alias("host"), text_or_empty().alias("text")
    )
    doc_metrics = pin(
        rows.select(
            "doc_id", "host", inline(array(compute_text_metrics(col("text"))))
        ).withColumns({"base_failed": rules.base_failed(), "failed": rules.failed()})
    )
    host_counts = pin(
        doc_metrics.groupBy("host").agg(
            F.count("*").alias("documents"), count_if("failed").alias("failures")
        )
    )
    prior = fit_prior(host_counts)
    failure_rate = prior.shrink(col("failures"), col("documents"))
    host_status = host_counts.select(
        "host",
        failure_rate.alias("host_failure_rate"),
        (1 - failure_rate < min_relative_pass_rate * (1 - prior.mean)).alias(
            "host_blocked"
        ),
    )
    return look_up(
        doc_metrics, host_status, ["host"], spread_by=["doc_id", "word_chars"]
    ).withColumn("kept", ~col("failed") & ~col("host_blocked"))


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to the per-host `failures` and `documents` by the method of moments.

    Hosts are weighted equally so that a large host does not dominate the prior. Sampling variance,
    which is highest for small hosts, is subtracted before estimating the strength.
    """
    failure_rate = col("failures") / col("documents")
    moments = avg(failure_rate), var_pop(failure_rate), avg(1 / col("documents"))
    mean, variance, mean_inv_size = host_counts.agg(
        *(F.round(moment, 12) for moment in moments)
    ).first()
    if mean is None or mean in (0, 1) or mean_inv_size == 1:
        return BetaPrior(mean or 0.0, MAX_PRIOR_STRENGTH)
    correlation = (variance / (mean * (1 - mean)) - mean_inv_size) / (1 - mean_inv_size)
    strength = 1 / correlation - 1 if correlation > 0 else MAX_PRIOR_STRENGTH
    return BetaPrior(mean, min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH))


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of text metrics, computed per row in O(n log n).

    `n_dup_lines` counts lines that duplicate an earlier line, ignoring lines without words.
    `n_repeat_words` counts words covered by a three-word window that occurs more than once.
    """

    def build_metrics(tokens: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_covered_words(_repeated_windows(tokens)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    word_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        words(text),
        lambda tokens: bind_once(
            word_lines, lambda lines: build_metrics(tokens, lines)
        ),
    )


def _repeated_windows(tokens: Column) -> Column:
    """Return the sorted start offsets of windows that occur more than once.

    Sorting strings is slow, so windows are first sorted as longs, with a hash in the high bits and
    the offset in the low bits. Only windows that share a hash are then sorted and compared as text.
    """

    def get_window(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(WINDOW_WORDS)]

    def pack_window(start: Column) -> Column:
        return shiftleft(xxhash64(*get_window(start)), 32).bitwiseOR(start)

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        )

    last_start = size(tokens) - WINDOW_WORDS
    starts = when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
        array().cast("array<int>")
    )
    candidates = _filter_duplicate_keys(
        transform(starts, pack_window), lambda packed: shiftright(packed, 32)
    )
    repeated = _filter_duplicate_keys(
        transform(candidates, unpack_window), lambda window: window["words"]
    )
    return sort_array(repeated["start"])


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the values whose `key` is duplicated. Sorting the values must also sort their keys."""

    def keep_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, index: (key(value) == key(get(sorted_values, index - 1)))
            | (key(value) == key(get(sorted_values, index + 1))),
        )

    return bind_once(sort_array(values), keep_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the given sorted start offsets."""

    def merge(acc: Column, start: Column) -> Column:
        end = start + WINDOW_WORDS
        covered = acc["covered"] + end - greatest(start, acc["end"])
        return struct(covered.alias("covered"), end.alias("end"))

    initial = struct(lit(0).alias("covered"), lit(0).alias("end"))
    return aggregate(starts, initial, merge, lambda acc: acc["covered"])
