"""Extract station names from GeoJSON map exports, parsing each file as a whole in the JVM."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    md5,
    schema_of_variant,
    transform,
    try_validate_utf8,
    try_variant_get,
    when,
)

from railspark.functions.verdicts import first_failure

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_map_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files recursively as `file_name` and `body`. The body is null if not valid UTF-8."""
    files = spark.read.text(str(folder), wholetext=True, recursiveFileLookup=True)
    return files.select(
        col("_metadata.file_path").alias("file_name"),
        try_validate_utf8("value").alias("body"),
    )


def parse_map_files(files: DataFrame) -> DataFrame:
    """Return each `file_name` with its distinct station `names`, or the `reason` parsing failed.

    Values are read as variants so that unexpected JSON types can be skipped. A string field would
    coerce the number 7 to the name "7", and a struct field would fail the whole file. Variants do
    not support duplicate keys, so files containing them fall back to parsing each feature from
    its JSON string, which keeps the last value of a duplicate key.
    """

    def name_from_variant(feature: Column) -> Column:
        return try_variant_get(feature, "$.properties.name", "variant")

    def name_from_text(feature: Column) -> Column:
        return from_json(feature, "properties STRUCT<name: VARIANT>")["properties"][
            "name"
        ]

    features = try_variant_get(
        _parse_document("VARIANT")["features"], "$", "array<variant>"
    )
    fallback_document = _parse_document("ARRAY<STRING>")
    name_values = coalesce(
        transform(features, name_from_variant),
        transform(fallback_document["features"], name_from_text),
        when(fallback_document.isNotNull(), array()),
    )
    string_values = F.filter(
        name_values, lambda value: schema_of_variant(value) == "STRING"
    )
    names = array_remove(array_distinct(string_values.cast("array<string>")), "")
    reason = first_failure(
        NO_TEXT=col("digest").isNull(), NOT_A_JSON_OBJECT=col("names").isNull()
    )
    return (
        files.withColumn("digest", md5("body"))
        .select("file_name", "digest", names.alias("names"))
        .withColumn("reason", reason)
    )


def _parse_document(features_type: str) -> Column:
    """Parse `body` with features as `features_type`; null unless it is a single valid JSON object.

    Spark's parser ignores trailing content after the first JSON value. To detect it, the body is
    wrapped in an array, followed by a sentinel element holding the body's digest. The body is valid
    only if the sentinel is parsed as the second element.
    """
    wrapped_json = concat(
        lit("["), "body", lit(',{"end_of_file":"'), "digest", lit('"}]')
    )
    schema = f"ARRAY<STRUCT<features: {features_type}, end_of_file: STRING>>"

    def unwrap_if_valid(elements: Column) -> Column:
        return when(get(elements, 1)["end_of_file"] == col("digest"), get(elements, 0))

    # Transform a single-element array so the JSON is parsed once even though it is used twice.
    return transform(
        array(from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)), unwrap_if_valid
    )[0]


def extract_station_names(parsed_files: DataFrame) -> DataFrame:
    """Return the `station_name` values in the parsed files, deduplicated by exact match."""
    names = parsed_files.select(explode_outer("names").alias("station_name"))
    return names.dropna().distinct()
