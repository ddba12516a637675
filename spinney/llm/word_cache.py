"""Cache the token ids of words in flat arrays that support vectorized lookups for a batch of texts."""

from collections.abc import Callable, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from spinney.llm.tasks import to_list_array, counts_to_offsets
from spinney.llm.words import WordBatch, to_binary_array, flatten_binary_array

MAX_CACHED_WORDS = 1 << 21

# A key holds a word's zero-padded bytes and its length. Words that do not fit are never cached.
_KEY_BYTES = 32
_KEY_MASKS = (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view(np.uint64)
_IDS_PER_WORD = 8
_WORDS_AT_ONCE = 1 << 13
_FREE = -1


class IdLists(NamedTuple):
    """A ragged array of token ids, stored as the flattened ids and the length of each list."""

    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, lists: Sequence[Sequence[int]], dtype: np.dtype) -> "IdLists":
        return cls(
            np.fromiter(chain.from_iterable(lists), dtype),
            np.fromiter(map(len, lists), np.int64),
        )

    @classmethod
    def joined(cls, parts: Sequence["IdLists"]) -> "IdLists":
        return cls(*map(np.concatenate, zip(*parts, strict=True)))

    def take(self, indices: np.ndarray) -> "IdLists":
        return _gather_ids(self.ids, counts_to_offsets(self.lengths), indices)

    def as_lists(self) -> pa.ListArray:
        return to_list_array(self.ids.astype(np.int32), self.lengths)

    def as_bytes(self) -> pa.BinaryArray:
        return to_binary_array(
            self.ids.view(np.uint8), counts_to_offsets(self.lengths) * self.ids.itemsize
        )


class WordCache:
    """An open-addressing hash table of up to ``MAX_CACHED_WORDS``, about 60 bytes each. Lookups compare full words."""

    def __init__(
        self, encode_words: Callable[[list[bytes]], IdLists], dtype: np.dtype
    ) -> None:
        self.encode_words = encode_words
        self.dtype = dtype
        self.n_words = 0
        self.slots = np.full(3 * MAX_CACHED_WORDS, _FREE, np.int32)
        self.keys = np.zeros((MAX_CACHED_WORDS, _KEY_BYTES // 8), np.uint64)
        self.bounds = np.zeros(MAX_CACHED_WORDS + 1, np.int32)
        self.ids = np.zeros(MAX_CACHED_WORDS * _IDS_PER_WORD, dtype)
        self.factors = np.random.default_rng(0).integers(
            2**64, size=_KEY_BYTES // 4, dtype=np.uint64
        )

    def encode(self, words: WordBatch) -> IdLists:
        """Return each text's token ids by concatenating the ids of its words."""
        keys, cacheable = _build_cache_keys(words.distinct)
        entries = self._find(keys)
        hits = np.flatnonzero(entries != _FREE)
        misses = np.flatnonzero(entries == _FREE)
        parts = [_gather_ids(self.ids, self.bounds, entries[hits])]
        for start in range(0, len(misses), _WORDS_AT_ONCE):
            batch = misses[start : start + _WORDS_AT_ONCE]
            parts.append(
                self.encode_words(
                    words.distinct.take(batch).to_numpy(zero_copy_only=False).tolist()
                )
            )
            self._remember(
                keys[batch[cacheable[batch]]],
                parts[-1].take(np.flatnonzero(cacheable[batch])),
            )

        positions = np.zeros(len(entries), np.int64)
        positions[np.append(hits, misses)] = np.arange(len(entries))
        ids, lengths = IdLists.joined(parts).take(positions.take(words.numbers))
        return IdLists(ids, np.diff(counts_to_offsets(lengths)[words.offsets]))

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            (keys.view(np.uint32) @ self.factors >> 32) * len(self.slots) >> 32
        ).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        entries = np.full(len(keys), _FREE)
        pending = np.arange(len(keys))
        slot = self._first_slots(keys)
        while len(pending):
            entry = entries[pending] = self.slots.take(slot, mode="wrap")
            is_collision = (entry != _FREE) & (
                self.keys.take(entry, axis=0) != keys[pending]
            ).any(axis=1)
            pending = pending[is_collision]
            slot = slot[is_collision] + 1
        return entries

    def _remember(self, keys: np.ndarray, encoded: IdLists) -> None:
        while self.n_words + len(keys) > len(self.keys) or self.bounds[
            self.n_words
        ] + len(encoded.ids) > len(self.ids):
            if not self.n_words:
                return
            # Evict the newer half, since the words seen first tend to be the most frequent.
            self.n_words //= 2
            self.slots[self.slots >= self.n_words] = _FREE
        entries = self.n_words + np.arange(len(keys))
        start = self.bounds[self.n_words]
        self.keys[entries], self.bounds[entries + 1] = keys, start + np.cumsum(
            encoded.lengths
        )
        self.ids[start : start + len(encoded.ids)] = encoded.ids
        self.n_words += len(keys)
        slot = self._first_slots(keys)
        while len(entries):
            is_free = self.slots[slot] == _FREE
            self.slots[slot[is_free]] = entries[is_free]
            is_collision = self.slots[slot] != entries
            entries = entries[is_collision]
            slot = (slot[is_collision] + 1) % len(self.slots)


def _build_cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's cache key and a mask of the words short enough to cache."""
    data, bounds = flatten_binary_array(words)
    sizes = np.diff(bounds).clip(max=_KEY_BYTES)
    padded = np.append(data, np.zeros(_KEY_BYTES, np.uint8))
    keys = (
        sliding_window_view(padded, _KEY_BYTES)[bounds[:-1]].view(np.uint64)
        & _KEY_MASKS[sizes]
    )
    keys.view(np.uint8)[:, -1] = sizes
    return keys, sizes < _KEY_BYTES


def _gather_ids(ids: np.ndarray, bounds: np.ndarray, indices: np.ndarray) -> IdLists:
    starts = bounds.take(indices).astype(np.int64)
    lengths = bounds.take(indices + 1) - starts
    offsets = counts_to_offsets(lengths)
    return IdLists(
        ids.take(np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])),
        lengths,
    )
