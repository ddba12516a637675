"""Split a batch of texts into words and dictionary-encode them, without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spinney.llm.tasks import counts_to_offsets


class WordBatch(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in text order.

    Word ``k`` is ``distinct[numbers[k]]`` and begins at byte ``starts[k]`` of the concatenated texts.
    Text ``t`` has the words from ``offsets[t]`` (inclusive) to ``offsets[t + 1]`` (exclusive).
    """

    distinct: pa.Array
    numbers: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Split non-null texts on ASCII whitespace (space and 0x09 to 0x0D)."""
    data, text_offsets = flatten_binary_array(texts)
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    continues_word = np.concatenate([[False], in_word[:-1] & in_word[1:], [False]])[
        : len(data) + 1
    ]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    return dictionary_encode_words(
        to_binary_array(data[in_word], counts_to_offsets(ends + 1 - starts)),
        starts,
        text_offsets,
    )


def dictionary_encode_words(
    words: pa.Array, starts: np.ndarray, text_offsets: np.ndarray
) -> WordBatch:
    """Build a :class:`WordBatch` from ``words``, their starting byte offsets, and the byte offsets of their texts."""
    encoded = words.dictionary_encode()
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        np.searchsorted(starts, text_offsets),
    )


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its offsets, including the final end offset."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.zeros(0, np.uint8), counts_to_offsets([])
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets. The inverse of :func:`flatten_binary_array`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
