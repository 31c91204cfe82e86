"""Mix sources to target weights by pivotal dependent rounding, using only DataFrame operations.

A source's sampling rate, its target divided by its size, is the expected number of copies of each
document. The fractional part is rounded by pivotal sampling (Deville and Tillé, "Unequal
probability sampling without replacement through a splitting method", 1998). Each step pools the
mass (expected word count) of two documents and assigns as much as fits to one of them, chosen at
random so that both expectations are preserved. This resolves one document and carries the other
forward. The steps run as a tree aggregation, where each node passes one unresolved document to its
parent.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from railspark.functions.draws import KeyedRandom
from railspark.llm.selection import replicate_documents
from railspark.llm.text import doc_id, text_hash, text_or_empty, words
from railspark.plans.checkpoints import pin, pin_and_measure
from railspark.plans.joins import look_up
from railspark.plans.numbering import number_rows

DRAW_STEPS = 1 << 40

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns `doc_id`, `source`, `size`, `source_size`, `target`, `copies`, `taken` and `text_hash`.

    Sizes are word counts, and the sources share `budget` times the corpus size; see
    `compute_source_targets`. Pivotal sampling preserves each source's total mass, and the last
    unresolved document is rounded to the nearest whole copy, so a source misses its target by at
    most half a document. Rows without words are never sampled. Null is treated as its own source.
    Duplicate rows are sampled separately. The result depends on the rows and `seed`, never on row
    order or partitioning. Documents are never truncated, regardless of length.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    word_count = size(words(text_or_empty())).cast("long")
    doc_sizes, metrics = pin_and_measure(
        docs.select(doc_id(), text_hash(), "source", word_count.alias("size")),
        places=count("*"),
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = compute_source_targets(pin(sources), weights, budget, max_copies)

    sort_keys = [
        "source",
        xxhash64(lit(seed), "doc_id", "text_hash"),
        "doc_id",
        "text_hash",
    ]
    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    indexed_docs = look_up(
        number_rows(doc_sizes, sort_keys, "place", 0), targets, ["source"], ["place"]
    )
    fractions = indexed_docs.select(
        "source", "place", "size", (rate % 1 * col("size")).alias("mass")
    )
    rounded_up = _apply_pivotal_sampling(
        fractions.filter("mass > 0"), metrics["places"], seed, fan_in
    )

    copies = floor(rate) + zeroifnull("extra")
    return indexed_docs.join(
        rounded_up.withColumn("extra", lit(1)), "place", "left"
    ).select(
        *["doc_id", "source", "size", "source_size", "target"],
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
        "text_hash",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row, with all its columns, according to its copy count from `plan_mix`."""
    return replicate_documents(
        docs, plan_mix(docs, weights, budget, max_copies, seed), ["source"]
    )


def compute_source_targets(
    sources: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Return each `source` and `source_size` with its `target` word count.

    `weights` is either a mapping by source name, where unlisted sources get zero weight, or a list
    that is cycled over the sources in code point order, nulls last. Each target is capped at
    `max_copies` times the source size, and the excess is redistributed by weight until no target
    exceeds its cap. Each iteration collects only four aggregates to the driver, so this scales to
    any number of sources.
    """
    weighted = _with_weights(sources, weights)
    weight = col("weight")
    cap = col("source_size") * float(max_copies)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        num_capped, total_words, capped_words, uncapped_weight = weighted.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = least(weight * words_per_weight, cap)
            return weighted.select("source", "source_size", target.alias("target"))
        words_per_weight = (budget * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        source = col("source")
        cases = [
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    weight_array = lit([float(value) for value in weights])
    ranked = number_rows(sources, [asc_nulls_last("source")], "rank", 0)
    return ranked.withColumn("weight", weight_array[col("rank") % len(weights)])


def _apply_pivotal_sampling(
    unresolved: DataFrame, num_rows: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the row index (`place`) of each document whose `mass` is rounded up to its `size`.

    Each tree node spans `fan_in` times as many row indices as its children, so it holds at most
    `fan_in` documents. The largest are paired first, which tends to leave a small one unresolved.
    """
    rounded_up, span = [], 1
    while span < num_rows:
        span *= fan_in
        candidates = sort_array(
            collect_list(struct("size", "place", "mass")), asc=False
        )
        nodes = pin(
            unresolved.groupBy("source", expr(f"place DIV {span}"))
            .agg(candidates.alias("entrants"))
            .select(
                "source", _sample_node(col("entrants"), seed, span).alias("outcome")
            )
        )
        rounded_up.append(nodes.select(explode("outcome.raised").alias("place")))
        unresolved = nodes.select("source", "outcome.holder.*").filter("mass > 0")
    rounded_up.append(unresolved.filter(2 * col("mass") >= col("size")).select("place"))
    return reduce(DataFrame.union, rounded_up)


def _sample_node(candidates: Column, seed: int, span: int) -> Column:
    """Run pivotal sampling over one tree node's documents.

    Returns a struct of `holder`, the document carrying the residual mass, and `raised`, the row
    indices rounded up to a whole copy.
    """

    def make_pivot(document: Column, mass: Column) -> Column:
        return document.withField("mass", mass).alias("holder")

    def transfer_mass(rounded_up: Column, recipient: Column, donor: Column) -> Column:
        total_mass = recipient["mass"] + donor["mass"]
        round_up_state = struct(
            make_pivot(donor, total_mass - recipient["size"]),
            concat(rounded_up, array(recipient["place"])).alias("raised"),
        )
        round_down_state = struct(
            make_pivot(recipient, total_mass), rounded_up.alias("raised")
        )
        return when(total_mass >= recipient["size"], round_up_state).otherwise(
            round_down_state
        )

    def sample_pair(acc: Column, candidate: Column) -> Column:
        pivot, rounded_up = acc["holder"], acc["raised"]
        gain = least(pivot["size"] - pivot["mass"], candidate["mass"])
        loss = least(candidate["size"] - candidate["mass"], pivot["mass"])
        draw = (
            KeyedRandom(seed, candidate["place"]).between(
                f"duel {span}", 0, DRAW_STEPS - 1
            )
            / DRAW_STEPS
        )
        return when(
            draw * (gain + loss) < loss, transfer_mass(rounded_up, pivot, candidate)
        ).otherwise(transfer_mass(rounded_up, candidate, pivot))

    initial_state = struct(
        candidates[0].alias("holder"), array().cast("array<long>").alias("raised")
    )
    return aggregate(
        F.slice(candidates, 2, size(candidates)), initial_state, sample_pair
    )
