"""Executor-side SentencePiece wrapper for chunking, encoding and decoding Arrow batches."""

import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"
# Word boundary marker that replaces spaces in normalised text.
MARKER = "▁"
# Concatenated protobuf messages are merged, so appending this to a model disables its normaliser:
# no character map, no leading marker and no whitespace removal.
NO_NORMALISER = bytes.fromhex("1a06 1200 1800 2000")

_CROSSES_A_MARKER = re.compile(f"[^{MARKER}]{MARKER}")


def default_model() -> str:
    """Return the path of the default model under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def broadcast_model(
    spark: SparkSession, path: str | None
) -> Callable[[], "PieceModel"]:
    """Broadcast a model file and return a loader for its `PieceModel`, cached per process."""
    definition = spark.sparkContext.broadcast(
        Path(path or default_model()).read_bytes()
    )
    return lambda: _load_piece_model(definition.value)


@lru_cache(maxsize=1)
def _load_piece_model(definition: bytes) -> "PieceModel":
    return PieceModel(definition)


class PieceModel:
    """A SentencePiece model that encodes by *chunk*: a run of markers and the word after it.

    If no piece has a marker after a non-marker character, pieces cannot cross chunk boundaries, so
    a text's token ids are the concatenation of its chunks' ids. For other models, the whole text is
    one chunk. The result is still exact, but work is saved only on duplicate texts.
    """

    def __init__(self, definition: bytes):
        self._whole = SentencePieceProcessor(model_proto=definition)
        self._verbatim = SentencePieceProcessor(model_proto=definition + NO_NORMALISER)
        pieces = self._whole.id_to_piece(list(range(self._whole.vocab_size())))
        self.keeps_words_apart = MARKER in pieces and not any(
            map(_CROSSES_A_MARKER.search, pieces)
        )
        self.end_id: int = self._whole.eos_id()
        self.id_type = np.dtype("<u2" if len(pieces) <= 1 << 16 else "<u4")

    def cut(self, texts: pa.BinaryArray) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalise and split texts, returning a flat array of chunks and each text's offsets."""
        normalised = [self._whole.normalize(text) for text in texts.to_pylist()]
        data = b"".join(normalised)
        text_offsets = np.cumsum([0, *map(len, normalised)])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.keeps_words_apart:
            first, second, third = MARKER.encode()
            codes = np.frombuffer(data, np.uint8)
            markers = np.flatnonzero(codes[:-2] == first)
            markers = markers[
                (codes[markers + 1] == second) & (codes[markers + 2] == third)
            ]
            is_boundary[markers] = True
            is_boundary[markers + len(MARKER.encode())] = False
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return _to_binary_array(data, offsets).dictionary_encode(), np.searchsorted(
            offsets, text_offsets
        )

    def segment(self, chunks: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each chunk into token ids, packed as `id_type` values."""
        ids = self._verbatim.encode(
            chunks.to_numpy(zero_copy_only=False).tolist(), num_threads=1
        )
        packed = np.fromiter(chain.from_iterable(ids), self.id_type).tobytes()
        return _to_binary_array(
            packed, np.cumsum([0, *map(len, ids)]) * self.id_type.itemsize
        )

    def decodable(self, sequences: pa.ListArray) -> pa.ListArray:
        """Replace sequences that contain a null or out-of-vocabulary id with null."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        rows = np.arange(len(sequences))
        parent_rows = np.repeat(rows, sequences.value_lengths().fill_null(0).to_numpy())
        invalid_rows = parent_rows[(ids < 0) | (ids >= self._whole.vocab_size())]
        return sequences.take(pa.array(rows, mask=np.isin(rows, invalid_rows)))

    def decode(self, sequences: pa.ListArray) -> pa.StringArray:
        """Decode each sequence of token ids to text, preserving nulls."""
        ids = sequences.values.to_numpy()
        bounds = pairwise(sequences.offsets.to_pylist())
        texts = [self._whole.decode(ids[start:end].tolist()) for start, end in bounds]
        is_null = sequences.is_null().to_numpy(zero_copy_only=False)
        return pa.array(texts, pa.string(), mask=is_null)


def _to_binary_array(data: bytes, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
