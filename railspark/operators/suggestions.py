"""Spelling suggestions for searched names that match no station.

Fuzzy matching uses signatures as blocking keys to avoid a cross join. Any two names within
`MAX_EDIT_DISTANCE` edits share at least one signature. An equi-join on the signature generates
candidate pairs, and edit distance is computed only for those.

* Short names use their deletion neighbourhood: the name with up to two characters removed (Bocek,
  Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007).
* That set grows quadratically with length, so long station names are split into three substrings
  instead. Two edits leave at least one substring intact and shifted by at most two positions (Li,
  Deng, Wang and Feng, "Pass-Join", 2011).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    left,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    xxhash64,
)

from railspark.functions.names import is_blank, name_key
from railspark.plans.checkpoints import pin
from railspark.sources.snapshot import Snapshot

MAX_EDIT_DISTANCE = 2
MAX_SHORT_NAME_LENGTH = 30


def suggest_station_names(searches: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return each unmatched lowercased name with its frequency and closest station match, if any.

    Ties are broken by the lowest station ID.
    """
    stations = snapshot.station.select(
        "station_id", "station_name", name_key("station_name").alias("known_name")
    )
    unmatched_names = pin(
        searches.select(explode(array("from_name", "to_name")).alias("name"))
        .filter(~is_blank("name"))
        .groupBy(name_key("name").alias("typed_name"))
        .agg(count("*").alias("uses"))
        .join(stations, col("typed_name") == col("known_name"), "left_anti")
    )
    best_matches = (
        _query_signatures(unmatched_names.select("typed_name"))
        .join(_station_signatures(stations).hint("merge"), "signature")
        .select("typed_name", "station_id")
        .distinct()
        .join(stations, "station_id")
        .withColumn("edits", levenshtein("typed_name", "known_name", MAX_EDIT_DISTANCE))
        .filter(col("edits") >= 0)
        .groupBy("typed_name")
        .agg(F.min(struct("edits", "station_id", "station_name")).alias("best"))
    )
    return unmatched_names.join(best_matches, "typed_name", "left").select(
        "typed_name", "uses", "best.station_id", "best.station_name", "best.edits"
    )


def _station_signatures(stations: DataFrame) -> DataFrame:
    length = F.length("known_name")
    deletions = _with_deletions(
        stations.filter(length <= MAX_SHORT_NAME_LENGTH), "known_name"
    )
    substrings = _with_substrings(
        stations.filter(length > MAX_SHORT_NAME_LENGTH), "known_name", length, lit(0)
    )
    return deletions.select("station_id", "signature").union(
        substrings.select("station_id", "signature")
    )


def _query_signatures(queries: DataFrame) -> DataFrame:
    """Generate the signatures used to look up candidate stations for each searched name."""
    length = F.length("typed_name")
    deletions = _with_deletions(
        queries.filter(length <= MAX_SHORT_NAME_LENGTH + MAX_EDIT_DISTANCE),
        "typed_name",
    )
    alignments = (
        queries.withColumn(
            "known_length",
            _explode_range(length - MAX_EDIT_DISTANCE, length + MAX_EDIT_DISTANCE),
        )
        .filter(col("known_length") > MAX_SHORT_NAME_LENGTH)
        .withColumn("shift", _explode_range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE))
    )
    substrings = _with_substrings(
        alignments, "typed_name", col("known_length"), col("shift")
    )
    return deletions.select("typed_name", "signature").union(
        substrings.select("typed_name", "signature")
    )


def _with_deletions(names: DataFrame, name_col: str) -> DataFrame:
    """Emit one signature row per deletion of up to two characters. Position 0 deletes nothing."""

    def delete_char(text: Column, position: Column) -> Column:
        return concat(left(text, position - 1), substr(text, position + 1))

    variant = delete_char(delete_char(col(name_col), col("later")), col("earlier"))
    return (
        names.withColumn("later", _explode_range(0, F.length(name_col)))
        .withColumn("earlier", _explode_range(0, greatest(col("later") - 1, lit(0))))
        .withColumn("signature", xxhash64(variant))
    )


def _with_substrings(
    names: DataFrame, name_col: str, target_length: Column, shift: Column
) -> DataFrame:
    """Emit one signature row per substring, sized from `target_length` and offset by `shift`."""
    num_substrings = MAX_EDIT_DISTANCE + 1
    size = floor(target_length / num_substrings).cast("int")
    substring = substr(col(name_col), col("piece") * size + shift + 1, size)
    return names.withColumn("piece", _explode_range(0, num_substrings - 1)).withColumn(
        "signature", xxhash64(target_length, "piece", substring)
    )


def _explode_range(low: Column | int, high: Column | int) -> Column:
    return explode(sequence(lit(low), lit(high)))
