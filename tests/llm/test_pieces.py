"""Test chunk-table tokenization against the SentencePiece library run on full texts."""

from collections import Counter
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from railspark.llm import pieces, queries
from railspark.llm.piece_model import PieceModel, default_model
from railspark.plans.checkpoints import pin
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support.tables import assert_same_rows, load

EDGE_CASE_TEXTS = [
    "  a  b ",
    " " * 40,
    "▁a▁ ▁b▁",
    "<s> </s> <unk>",
    "a\r\n b\t",
    "ﬁ Ａ 漢字 ▂",
    "x" * 9000,
]
TEXT_STRATEGY = st.text(
    st.sampled_from("  ▁▂ab\n\r.é😀") | st.characters(codec="utf-8")
)
# Protobuf fragments appended to a model file to add a cross-word piece or remove extra whitespace.
CROSS_WORD_PIECE_PROTO = b"\x0a\x09\x0a\x05" + "a▁b".encode() + b"\x18\x04"
COLLAPSE_WHITESPACE_PROTO = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def definition() -> bytes:
    return Path(default_model()).read_bytes()


@pytest.fixture(
    scope="module",
    params=[b"", COLLAPSE_WHITESPACE_PROTO, CROSS_WORD_PIECE_PROTO],
    ids=range(3),
)
def both_ways(request, definition):
    model = PieceModel(definition + request.param)
    assert model.keeps_words_apart == (request.param != CROSS_WORD_PIECE_PROTO)
    return model, SentencePieceProcessor(model_proto=definition + request.param)


def reference_tokenize(definition, rows, add_end=True):
    processor = SentencePieceProcessor(model_proto=definition)
    for doc_id, text, *_ in rows:
        ids = processor.encode(text or "", add_eos=add_end)
        yield {"doc_id": doc_id, "ids": ids, "text": processor.decode(ids)}


@settings(deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_chunked_encoding_matches_full_text_encoding(both_ways, texts):
    model, processor = both_ways
    chunks, bounds = model.cut(pa.array([text.encode() for text in texts]))
    ids = (
        model.segment(chunks.dictionary).take(chunks.indices).to_pylist()
        if len(chunks)
        else []
    )
    joined = [b"".join(ids[start:end]) for start, end in pairwise(bounds)]
    assert [
        np.frombuffer(ids, model.id_type).tolist() for ids in joined
    ] == processor.encode(texts)


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 20_000, 1 << 25], ids=["none", "some", "all"]
)
def test_encodes_edge_cases_at_any_broadcast_limit(
    spark, like_a_cluster, definition, broadcast_bytes
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *make_edge_case_rows(),
        (None, "another without an id"),
        (None, None),
    ]
    encoded_df = pieces.encode_documents(
        documents(spark, rows), broadcast_bytes=broadcast_bytes
    )
    assert_same_rows(
        pieces.decode_documents(encoded_df), list(reference_tokenize(definition, rows))
    )


def test_supports_model_with_cross_word_pieces(spark, tmp_path, definition):
    path = tmp_path / "crossing.model"
    rows = [(1, "a b a c"), (2, ""), (3, "a b a c")]
    path.write_bytes(definition + CROSS_WORD_PIECE_PROTO)
    encoded_df = pieces.encode_documents(
        documents(spark, rows), str(path), add_end=False
    )
    expected = list(reference_tokenize(path.read_bytes(), rows, add_end=False))
    assert 32_000 in expected[0]["ids"]
    assert_same_rows(pieces.decode_documents(encoded_df, str(path)), expected)


def test_chunk_table_is_deduplicated_and_frequent_chunks_fit_byte_limit(spark):
    texts = [f"the {generate_text(n, 200)} the" for n in range(30)]
    chunks_df = pin(pieces.build_chunk_table(documents(spark, list(enumerate(texts)))))
    expected_counts = Counter(f"▁{word}" for text in texts for word in text.split())
    actual = sorted((row.chunk.decode(), row.uses) for row in chunks_df.collect())
    assert actual == sorted(expected_counts.items())

    frequent = pieces._select_frequent_chunks(chunks_df, max_bytes=2000)
    assert "▁the".encode() in frequent.chunks.to_pylist()
    assert 1000 < sum(array.nbytes for array in vars(frequent).values()) <= 2000


def test_decode_handles_null_ids_and_empty_input(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, []), (3, [264])], "doc_id long, ids array<int>"
    )
    decoded_df = pieces.decode_documents(encoded_df.coalesce(1)).select(
        "doc_id", "text"
    )
    assert sorted(decoded_df.collect()) == [(1, None), (2, ""), (3, "a")]
    assert (
        pieces.decode_documents(pieces.encode_documents(documents(spark, []))).collect()
        == []
    )


def test_invalid_token_ids_decode_to_null_without_affecting_other_rows(spark):
    rows = list(
        enumerate([[264, None], None, [264], [32_000], [], [264, -1], [264, 264]])
    )
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1)
    texts = [None, None, "a", None, "", None, "a a"]
    expected = [(*row, text) for row, text in zip(rows, texts)]
    assert pieces.decode_documents(encoded_df).collect() == expected


def test_query_matches_reference_on_corpus(spark, corpus, definition):
    rows = [(row["doc_id"], row["text"]) for row in load(corpus, "documents")]
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(row["ids"]),
            "ids_sha256": sha256(" ".join(map(str, row["ids"])).encode()).hexdigest(),
            "decoded_sha256": sha256(row["text"].encode()).hexdigest(),
        }
        for row in reference_tokenize(definition, rows)
    ]
    assert_same_rows(queries.sentence_pieces(spark, corpus), expected)
