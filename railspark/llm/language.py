"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary of its most frequent words. A text is
compressed with every dictionary and assigned the language with the smallest output. If the margin
over the runner-up is too small, the text is rejected as mixed, too short or in an unknown language.
"""

import string
from collections.abc import Iterator, Mapping
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from railspark.llm.selection import row_struct
from railspark.llm.text import doc_id, text_or_empty
from railspark.llm.workers import prepare_workers

UNDETERMINED = "und"
MIN_MARGIN = 0.02

# Compress in independent blocks, since a long text would otherwise act as its own dictionary.
BLOCK_BYTES = 1024
# The length cap splits scripts written without spaces into short tokens for training.
LETTERS = r"[\p{L}\p{M}]{1,24}"

_NOT_LETTERS = (string.digits + string.punctuation).encode()
_TO_SPACES = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)

Dictionaries = Mapping[str, bytes]


def train_dictionaries(
    labelled_docs: DataFrame,
    sample_documents: int = 2000,
    dictionary_words: int = 2000,
    max_languages: int = 500,
) -> dict[str, bytes]:
    """Train one dictionary per `lang` on the full `text` of about `sample_documents` rows each.

    Rows with a null text or language are ignored, and texts are deduplicated per language. The
    model holds at most `max_languages * dictionary_words` short words; exceeding `max_languages`
    raises a `ValueError`. Languages are returned in descending order of row count.
    """
    valid_docs = labelled_docs.select("doc_id", "lang", "text").dropna(
        subset=["lang", "text"]
    )
    lang_counts = valid_docs.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(lang_counts) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    if not lang_counts:
        return {}
    strides = create_map(
        *(
            lit(item)
            for lang, count in lang_counts
            for item in (lang, -(-count // sample_documents))
        )
    )
    sample = valid_docs.filter(
        pmod(xxhash64("doc_id", "text"), strides[col("lang")]) == 0
    )
    vocabulary = array_distinct(regexp_extract_all(lower("text"), lit(LETTERS), 0))
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    # Matches near a dictionary's end are cheapest to encode, so the most frequent words go last.
    sorted_words = sort_array(collect_list(struct("rank", "word")), asc=False)["word"]
    contents = (
        sample.select("lang", "text")
        .distinct()
        .select("lang", explode(vocabulary).alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= dictionary_words)
        .groupBy("lang")
        .agg(array_join(sorted_words, " "))
    )
    words_by_lang = dict(contents.collect())
    sorted_langs = [
        lang for lang, _ in sorted(lang_counts, key=lambda row: (-row[1], row[0]))
    ]
    return {
        lang: f" {words_by_lang[lang]} ".encode()
        for lang in sorted_langs
        if lang in words_by_lang
    }


def identify_languages(
    docs: DataFrame, dictionaries: Dictionaries, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `rejected` for each row, using only its full text.

    `score` is the margin: the best language's relative saving in compressed size over the
    runner-up. Rows below `min_margin` are rejected but keep their prediction. Ties go to the
    language listed first. Texts that are null or have no letters are rejected as `und` with a score
    of 0, as are all texts if `dictionaries` is empty. With a single language, the margin is
    measured against compression without a dictionary.
    """
    prediction = _predict_language(docs.sparkSession, dictionaries, min_margin)
    return docs.select(doc_id(), prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: Dictionaries, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the rows that `identify_languages` accepts, unchanged and without a shuffle.

    If `dictionaries` is empty, no language can be identified, so all texts with a letter are kept.
    """
    if not dictionaries:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    prediction = _predict_language(docs.sparkSession, dictionaries, min_margin)
    classified_docs = docs.select(
        row_struct(docs).alias("row"), prediction.alias("verdict")
    )
    return classified_docs.filter(~col("verdict.rejected")).select("row.*")


class LanguageClassifier:
    """Predicts the language of a single text by comparing compressed sizes."""

    def __init__(self, dictionaries: Dictionaries):
        self._languages = list(dictionaries)
        self._encoders = [
            _build_compressor(dictionaries[lang]) for lang in self._languages
        ]
        self._plain = _build_compressor(b"")

    def classify(self, text: str) -> tuple[str, float]:
        """Return the language with the smallest compressed size and its margin."""
        if not self._languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        normalized = b" %b " % b" ".join(
            text.lower().encode().translate(_TO_SPACES).split()
        )
        blocks = [
            normalized[i : i + BLOCK_BYTES]
            for i in range(0, len(normalized), BLOCK_BYTES)
        ]

        def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(len(compressor.compress(block)) for block in blocks)

        sizes = zip(map(compressed_size, self._encoders), self._languages)
        (best_size, language), *others = sorted(sizes, key=itemgetter(0))
        runner_up_size = others[0][0] if others else compressed_size(self._plain)
        return language, max(0.0, 1 - best_size / runner_up_size)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor tuned for short matches and minimal header overhead."""
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_LAZY,
        window_log=19,
        hash_log=15,
        chain_log=15,
        search_log=3,
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _predict_language(
    spark: SparkSession, dictionaries: Dictionaries, min_margin: float
) -> Column:
    prepare_workers(spark)
    model = spark.sparkContext.broadcast(dict(dictionaries))

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def classify_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = LanguageClassifier(model.value)
        for texts in batches:
            results = (classifier.classify(text.as_py()) for text in texts)
            predictions = [
                (language, margin, language == UNDETERMINED or margin < min_margin)
                for language, margin in results
            ]
            yield pa.array(predictions, _PREDICTION_TYPE)

    return classify_batches(text_or_empty())
