"""Tokenize text in bounded memory, using a tokenizer file from the `tokenizers` library."""

import codecs
import os
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from railspark.llm.word_cache import TOKEN_ID_DTYPE, WordCache, concat_ranges

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
WORDS_PER_BATCH = 1 << 16
WORDS_PER_CHUNK = 200

# A space followed by Latin, Greek or Cyrillic letters: a single pre-token in any Unicode version.
PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-ҁ]+$"

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = {*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3}
_WHITESPACE_BYTES = set(b" \t\n")
_LETTER_BYTES = set(string.ascii_letters.encode())
# Byte-level vocabularies map visible bytes to themselves and the rest to U+0100 onwards.
_PLACEHOLDER_CHARS = map(chr, count(256))
_BYTE_SYMBOLS = "".join(
    symbol if symbol.isprintable() and symbol != " " else next(_PLACEHOLDER_CHARS)
    for symbol in map(chr, range(256))
)


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def broadcast_encoder(spark: SparkSession, path: str | None) -> Callable[[], "Encoder"]:
    """Broadcast a tokenizer file and return a getter for each worker process's `Encoder`."""
    definition = spark.sparkContext.broadcast(
        Path(path or default_tokenizer_path()).read_text("utf-8")
    )
    return lambda: _get_encoder(definition.value)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> "Encoder":
    return Encoder(definition)


class Encoder:
    """Produces the same ids as the tokenizer does for whole texts, without adding special tokens.

    A byte-level BPE never merges across the space before a word, or past a word's last letter. For
    these tokenizers, texts are split at those boundaries and only uncached words are encoded, which
    is many times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._merges_only = Tokenizer(self._tokenizer.model)
        self._cache = WordCache(self._encode_words)
        # Never split inside an added token or in the whitespace before one.
        added_tokens = [
            t.content.encode()
            for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._begin_words = (
            set(range(256))
            - _WHITESPACE_LEAD_BYTES
            - {token[0] for token in added_tokens}
        )
        self._end_words = set(range(128)) - _LETTER_BYTES - set(b"".join(added_tokens))

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with `eos_id` after each text, and each text's end offset."""
        if self._token_bytes is None:
            ids, counts = _encode_batch(self._tokenizer, texts.to_pylist())
            ends = np.cumsum(counts)
        else:
            ids, ends = self._encode_by_words(texts.cast(pa.large_binary()).to_pylist())
        return np.insert(ids, ends, eos_id), ends + np.arange(1, len(ends) + 1)

    def _encode_by_words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        content = b"".join(texts)

        def match_bytes(byte_values: set[int]) -> np.ndarray:
            return np.frombuffer(
                content.translate(bytes(b in byte_values for b in range(256))), bool
            )

        text_ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[:-2] = (
            match_bytes(_WHITESPACE_BYTES)[:-1] & match_bytes(self._begin_words)[1:]
        )
        # Trailing whitespace must not attach to the first word of the next text.
        is_boundary[text_ends - 1] = False
        is_boundary[1:-1] |= (
            match_bytes(_LETTER_BYTES)[:-1] & match_bytes(self._end_words)[1:]
        )
        is_boundary[0] = is_boundary[text_ends] = True
        boundaries = np.flatnonzero(is_boundary)

        encoded_batches = [(np.empty(0, TOKEN_ID_DTYPE), np.zeros(1, np.int64))]
        for start in range(0, len(boundaries) - 1, WORDS_PER_BATCH):
            offsets = boundaries[start : start + WORDS_PER_BATCH + 1]
            encoded_batches.append(
                self._cache.look_up(
                    content[offsets[0] : offsets[-1]], offsets - offsets[0]
                )
            )
        ids, counts = map(np.concatenate, zip(*encoded_batches))
        return ids, np.cumsum(counts)[np.searchsorted(boundaries, text_ends)]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        encoded_non_plain = _encode_batch(
            self._tokenizer, words.filter(~is_plain).to_pylist()
        )
        ids, counts = map(
            np.concatenate,
            zip(encoded_non_plain, self._encode_plain(words.filter(is_plain))),
        )
        order = np.argsort(np.argsort(is_plain, kind="stable"))
        return (
            ids[concat_ranges((np.cumsum(counts) - counts)[order], counts[order])],
            counts[order],
        )

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks of plain words directly with the BPE model; they need no pre-tokenization."""
        word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        chunks = [
            codecs.charmap_decode(
                b"".join(word_bytes[i : i + WORDS_PER_CHUNK]), None, _BYTE_SYMBOLS
            )[0]
            for i in range(0, len(word_bytes), WORDS_PER_CHUNK)
        ]
        ids, _ = _encode_batch(self._merges_only, chunks)
        token_ends = np.cumsum(self._token_bytes[ids])
        word_ends = np.cumsum(pc.binary_length(words))
        last_token_indices = np.searchsorted(token_ends, word_ends)
        if (token_ends[last_token_indices] != word_ends).any():
            return _encode_batch(self._tokenizer, words.to_pylist())
        return ids, np.diff(last_token_indices, prepend=-1)


def _encode_batch(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and the token count of each text."""
    encoded = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE), np.fromiter(
        map(len, encoded), np.int64
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length by id, or None if word-by-word encoding is unsupported."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab()
    supports_word_encoding = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and not model.ignore_merges
        and all(symbol in vocabulary for symbol in pre_tokenizer.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word
            for token in added_tokens.values()
        )
        and all(
            _WHITESPACE_BYTES.isdisjoint(token.content.encode())
            for token in added_tokens.values()
        )
    )
    if not supports_word_encoding:
        return None
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    byte_lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return byte_lengths
