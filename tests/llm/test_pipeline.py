"""Tests for the corpus pipeline stages, individually and end to end."""

from collections import Counter
from itertools import chain

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from railspark.llm.tokens import default_tokenizer_path
from railspark.plans.checkpoints import pin
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.llm.test_packing import assert_packed
from tests.support.tables import assert_same_rows, collect_rows


def test_pipeline_applies_every_stage(spark, tmp_path, encode):
    languages = enumerate(["aa", "bb"] * 15)
    clean_rows = [
        (n, generate_text(n, 150, lang), lang, f"source {n % 3}")
        for n, lang in languages
    ]
    long_text = generate_text(77, 5000)
    dirty_rows = [
        (100, "0123 4567 !!!", "aa", "source 0"),
        (101, clean_rows[0][1].upper(), "aa", "source 1"),
        (102, long_text, None, None),
        (103, f"{long_text} kami", "aa", "source 2"),
    ]
    corpus_dir = str(tmp_path)
    docs = documents(spark, clean_rows + dirty_rows + make_edge_case_rows())
    docs.write.parquet(f"{corpus_dir}/documents.parquet")

    id_counts = [Counter(row.doc_id for row in docs.collect())]
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == docs.dtypes
        stage_dfs.append(pin(stage(spark, stage_dfs[-1], corpus_dir)))
        id_counts.append(Counter(row.doc_id for row in stage_dfs[-1].collect()))
    initial, after_lang_id, after_exact_dedup, after_near_dedup, after_mixing, _ = (
        id_counts
    )

    assert sorted(initial - after_lang_id) == [100, 1000, 1001, 1002, 1003, 1004]
    assert after_lang_id - after_exact_dedup == {0: 1, 1010: 1}
    assert after_exact_dedup - after_near_dedup == {103: 1}
    assert all(
        copies <= 2 * after_near_dedup[doc_id]
        for doc_id, copies in after_mixing.items()
    )
    assert after_mixing.total() > after_near_dedup.total()
    pieces = collect_rows(stage_dfs[-1])
    assert_packed(
        pieces,
        [(row.doc_id, row.text) for row in stage_dfs[-2].collect()],
        encode,
        1024,
    )
    assert_same_rows(
        corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/sequences"), pieces
    )

    decode = Tokenizer.from_file(default_tokenizer_path()).decode
    sequences = {}
    for row in collect_rows(spark.read.parquet(f"{corpus_dir}/sequences")):
        sequences[row["sequence_id"]] = np.frombuffer(row["ids"], "<u4").tolist()
    assert sum(map(len, sequences.values())) == sum(piece["length"] for piece in pieces)
    for document in stage_dfs[-2].filter("doc_id < 1010").collect():
        doc_pieces = {p["piece"]: p for p in pieces if p["doc_id"] == document.doc_id}
        sorted_pieces = map(doc_pieces.get, sorted(doc_pieces))
        parts = (
            sequences[p["sequence_id"]][p["offset"] :][: p["length"]]
            for p in sorted_pieces
        )
        assert decode(list(chain(*parts))[:-1]) == document.text


def test_identify_language_keeps_valid_texts_in_unlabeled_corpus(spark, tmp_path):
    rows = [
        *((n, generate_text(n, 100)) for n in range(20)),
        (20, "Один"),
        (21, "123 !"),
        (22, None),
    ]
    filtered_df = corpus_pipeline.identify_language(
        spark, documents(spark, rows), str(tmp_path)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(21))


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None)] * 2], ids=["empty", "all null"]
)
@pytest.mark.parametrize(("place", "left"), [(0, 0), (1, 1), (2, 1), (3, 0), (4, 2)])
def test_stage_handles_empty_and_all_null_input(spark, tmp_path, rows, place, left):
    _, stage = corpus_pipeline.STAGES[place]
    assert stage(spark, documents(spark, rows), str(tmp_path)).count() == (
        left if rows else 0
    )
