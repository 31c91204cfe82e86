"""Queries that run each operator on a full table in a data folder, with production settings."""

from hashlib import sha256
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from railspark.llm import (
    exact_dedup,
    language,
    mixing,
    packing,
    passages,
    pieces,
    quality,
    simhash,
    templates,
    token_store,
    vector_codes,
    whitening,
)
from railspark.llm.pii.detection import adapt_tagger, detect_pii
from railspark.plans.checkpoints import new_output_path, pin
from railspark.plans.joins import look_up
from railspark.sources.snapshot import table_path

STREAM_END_ID = 0
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
FOLDS = 5
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2
SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 2
# Scale and zero point for quantising embeddings to positive fixed-point values before whitening.
FIXED_POINT_STEPS = 64
FIXED_POINT_ZERO = 1_000_000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "embeddings"))


def duckdb_statement(name: str) -> str:
    """Return the DuckDB SQL equivalent of the query `name`."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Write token ids to shared storage and read back each document's position and CRC."""
    path = new_output_path(spark, "tokens")
    token_store.write_tokens(read_documents(spark, folder), path, STREAM_END_ID)
    return token_store.read_tokens(spark, path).drop("ids")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    components = simhash.find_near_duplicates(
        read_documents(spark, folder), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's main content as plain text, removing site boilerplate."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    return templates.extract_main_text(pages).withColumn(
        "n_chars", length("text").cast("long")
    )


def pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the regex matches."""

    def format_spans(spans_col: str) -> Column:
        fields = ("kind", "start", "end")
        formatted = transform(
            spans_col, lambda span: concat_ws(":", *(span[name] for name in fields))
        )
        return array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        matches = F.filter("base_spans", lambda span: span["kind"] == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    docs = read_documents(spark, folder)
    return detect_pii(docs, adapt_tagger(docs)).select(
        "doc_id",
        *map(count_matches, ["email", "ip", "card", "phone"]),
        sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using `source` as the host."""
    return quality.evaluate_quality_by_host(
        read_documents(spark, folder), host="source"
    ).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        *["base_failed", "kept", "host_failure_rate", "host_blocked"],
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` fold."""
    docs = read_documents(spark, folder)
    dictionaries = language.train_dictionaries(docs.filter(~_is_held_out()))
    return language.identify_languages(docs, dictionaries).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring ASCII case."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, folder)).select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the passages of 50+ words each document shares with another, and its cleaned text."""
    return passages.remove_repeated_passages(read_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk with its position in a packed training sequence."""
    docs = read_documents(spark, folder)
    return packing.pack_documents(
        docs, SEQUENCE_TOKENS, SEQUENCE_END_ID, keep_ids=False
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    plan = mixing.plan_mix(
        read_documents(spark, folder), SOURCE_WEIGHTS, MIX_BUDGET, MAX_COPIES
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's four-byte code, quantisation error and its label's total error."""
    codes, codebooks = vector_codes.compress_vectors(
        read_embeddings(spark, folder), carry=["label"]
    )
    codes = pin(codes)
    label_errors = pin(codes.groupBy("label").agg(F.sum("error").alias("label_error")))
    digest = sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return look_up(codes, label_errors, ["label"], spread_by=["vec_id", "code"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    return pieces.encode_documents(read_documents(spark, folder), decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 32 whitened components of each embedding, one row per component.

    `deviation` is the embedding's squared distance from the mean, multiplied by n squared to make
    it an integer. It is null on 64-bit overflow, which starts at around ten million rows.
    """

    def to_fixed_point(value: Column) -> Column:
        scaled = value.cast("double") * FIXED_POINT_STEPS
        # Doubles from 2 ** 52 up are integral or non-finite, and `floor` would clamp them to a long.
        return (
            when(F.abs(scaled) < 2.0**52, floor(scaled)).otherwise(scaled)
            + FIXED_POINT_ZERO
        )

    vectors = read_embeddings(spark, folder).select(
        "vec_id", transform("embedding", to_fixed_point).alias("embedding")
    )
    whitened, model, identity_error = whitening.whiten(vectors)
    n = lit(model.count).cast("long")

    def squared_diff(value: Column, total: Column) -> Column:
        diff = try_subtract(
            try_multiply(n, value.try_cast("long")), total.try_cast("long")
        )
        return try_multiply(diff, diff)

    squared_diffs = zip_with("embedding", lit(model.sums), squared_diff)
    deviation = aggregate(
        squared_diffs, lit(0).cast("long"), lambda acc, x: try_add(acc, x)
    )
    return (
        whitened.select("vec_id", "whitened", deviation.alias("deviation"))
        .select("vec_id", "deviation", posexplode("whitened"))
        .select(
            "vec_id",
            (col("pos") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            col("col").alias("whitened"),
            lit(model.explained)[col("pos")].alias("explained"),
            lit(identity_error).alias("identity_error"),
        )
    )


def _is_held_out() -> Column:
    """Return whether a document is in the first fold. Documents with a null id are also held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(True))
