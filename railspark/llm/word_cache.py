"""A fixed-memory cache of token ids per word, with vectorized lookups and inserts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

TOKEN_ID_DTYPE = np.dtype("<u4")
KEY_BYTES = 24
SLOT_BITS = 21
MAX_POOL_BYTES = 32 << 20

# A key is a word's bytes padded with 0xFF, which never occurs in UTF-8.
_PADDING_MASKS = (
    (0xFF * ~np.tri(KEY_BYTES + 1, KEY_BYTES, -1, bool)).astype(np.uint8).view("<u8")
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Maps words to their concatenated token ids and the token count of each word.
EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class WordCache:
    """A direct-mapped cache: each slot holds the last word inserted and a pointer to its token ids.

    Keys are compared in full, so hash collisions only affect performance. Words longer than a key
    are encoded every time, and the cache is cleared once its token id pool is full.
    """

    def __init__(self, encode: EncodeFn):
        self._encode = encode
        self._clear()

    def look_up(
        self, content: bytes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `EncodeFn` result for the words in UTF-8 `content` delimited by `offsets`."""
        if len(self._pool) > MAX_POOL_BYTES:
            self._clear()
        lengths = np.diff(offsets)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        words = pa.Array.from_buffers(pa.large_string(), len(lengths), buffers)
        windows = np.ndarray(
            len(content), f"V{KEY_BYTES}", content + bytes(KEY_BYTES), strides=1
        )
        keys = windows[offsets[:-1]].view("<u8").reshape(len(lengths), -1)
        keys |= _PADDING_MASKS.take(lengths, axis=0, mode="clip")
        hashes = np.zeros(len(keys), np.uint64)
        for key_part in keys.T:
            hashes = (hashes ^ hashes >> 32 ^ key_part) * _HASH_MULTIPLIER
        slots = (hashes >> (64 - SLOT_BITS)).astype(np.intp)
        is_cacheable = lengths <= KEY_BYTES

        pointers = self._places(keys, slots, is_cacheable)
        misses = np.flatnonzero(is_cacheable & (pointers == 0))
        to_insert = misses[np.unique(slots[misses], return_index=True)[1]]
        self._slots[slots[to_insert]] = np.column_stack(
            [keys[to_insert], self._add(words, to_insert)]
        )
        pointers[misses] = self._places(
            keys[misses], slots[misses], is_cacheable[misses]
        )
        uncached = np.flatnonzero(pointers == 0)
        pointers[uncached] = self._add(words, uncached)

        counts, starts = pointers.view("<u4").reshape(-1, 2).T.astype(np.intp)
        return (
            np.frombuffer(self._pool, TOKEN_ID_DTYPE).take(
                concat_ranges(starts, counts)
            ),
            counts,
        )

    def _places(
        self, keys: np.ndarray, slots: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return each word's pointer, `pool_offset << 32 | token_count`, or 0 on a cache miss."""
        *stored_parts, pointers = self._slots.take(slots, axis=0).T
        for stored_part, key_part in zip(stored_parts, keys.T, strict=True):
            mask = mask & (stored_part == key_part)
        return pointers * mask

    def _add(self, words: pa.Array, indices: np.ndarray) -> np.ndarray:
        ids, counts = self._encode(words.take(indices))
        starts = len(self._pool) // TOKEN_ID_DTYPE.itemsize + np.cumsum(counts) - counts
        self._pool += ids.tobytes()
        return (starts << 32 | counts).astype("<u8")

    def _clear(self) -> None:
        self._slots = np.zeros((1 << SLOT_BITS, KEY_BYTES // 8 + 1), "<u8")
        self._pool = bytearray()


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges [start, start + count) for each start and count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )
