"""Test language identification accuracy on held-out documents and edge cases."""

import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import col, when

from railspark.llm import language, queries
from tests.llm.support import SYLLABLES, documents, generate_text
from tests.support.tables import assert_same_rows, index_by, load, collect_rows

LABELLED_ROWS = [
    (n, generate_text(n, 200, lang), lang)
    for n, lang in enumerate(list(SYLLABLES) * 10)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return language.train_dictionaries(
        documents(spark, [*LABELLED_ROWS, (50, None, "zz"), (51, "a b")])
    )


def test_identifies_held_out_documents_without_label_leakage(spark, corpus, tmp_path):
    actual = collect_rows(queries.languages(spark, corpus))
    docs_by_id = index_by(load(corpus, "documents"), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in actual
    )
    correct = [
        row["lang_pred"] == docs_by_id[row["doc_id"]]["lang"]
        for row in actual
        if row["held_out"]
    ]
    assert np.mean(correct) > 0.97
    assert np.mean([row["rejected"] for row in actual]) < 0.02

    held_out_ids = [row["doc_id"] for row in actual if row["held_out"]]
    corrupted_lang = when(col("doc_id").isin(held_out_ids), "wrong").otherwise(
        col("lang")
    )
    docs = queries.read_documents(spark, corpus).withColumn("lang", corrupted_lang)
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(queries.languages(spark, str(tmp_path)), actual)


def test_handles_edge_case_and_ambiguous_texts(spark, dictionaries):
    cases = [
        (generate_text(100, 30, "bb").upper(), "bb", False),
        (" $$$ ".join(generate_text(101, 30, "cc").split()), "cc", False),
        (
            generate_text(102, 500, "bb") + " " + generate_text(103, 50_000, "aa"),
            "aa",
            False,
        ),
        ("неизвестный язык " * 5, "aa", True),
        ("12 + 34 😀", "und", True),
        ("", "und", True),
        (None, "und", True),
    ]
    docs = documents(
        spark, [(doc_id, case[0], "ignored") for doc_id, case in enumerate(cases)] * 2
    )
    actual = language.identify_languages(docs, dictionaries).collect()
    assert dictionaries.keys() == SYLLABLES.keys()
    assert len(actual) == 2 * len(cases)
    for row in actual:
        assert (row.lang_pred, row.rejected) == cases[row.doc_id][1:]
        assert 0 <= row.score <= 1

    identified_df = language.drop_unidentified(docs, dictionaries)
    assert_same_rows(identified_df, collect_rows(docs.filter("doc_id < 3")))


def test_rejects_indistinguishable_languages(dictionaries):
    classifier = language.LanguageClassifier(
        {"one": dictionaries["aa"], "two": dictionaries["aa"]}
    )
    assert classifier.classify(generate_text(7, 100)) == ("one", 0.0)


def test_classifier_handles_one_or_zero_languages(spark, dictionaries):
    classifier = language.LanguageClassifier({"aa": dictionaries["aa"]})
    assert (
        classifier.classify(generate_text(7, 50))[1]
        > language.MIN_MARGIN
        > classifier.classify("χαίρε κόσμε")[1]
    )
    assert language.train_dictionaries(documents(spark, [(1, "no label")])) == {}
    assert language.LanguageClassifier({}).classify("some text") == ("und", 0.0)


def test_training_enforces_model_size_limits(spark):
    docs = documents(spark, LABELLED_ROWS)
    small_dictionaries = language.train_dictionaries(
        docs, sample_documents=5, dictionary_words=20
    )
    assert [len(content.split()) for content in small_dictionaries.values()] == [
        20,
        20,
        20,
    ]
    with pytest.raises(ValueError, match="more than 2 languages"):
        language.train_dictionaries(docs, max_languages=2)


def test_predictions_match_zstd_compression_reference(spark, dictionaries):
    def compressed_size(text, lang):
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionaries[lang], zstandard.DICT_TYPE_RAWCONTENT
        )
        return len(
            zstandard.ZstdCompressor(dict_data=zstd_dict).compress(text.encode())
        )

    rows = [
        (n, generate_text(500 + n, 10 + n, lang))
        for n, lang in enumerate(list(SYLLABLES) * 10)
    ]
    predictions_df = language.identify_languages(documents(spark, rows), dictionaries)
    expected = {
        n: min(dictionaries, key=lambda lang: compressed_size(text, lang))
        for n, text in rows
    }
    assert dict(predictions_df.select("doc_id", "lang_pred").collect()) == expected
    assert (
        language.identify_languages(documents(spark, []), dictionaries).collect() == []
    )
