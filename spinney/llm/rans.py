"""Static, interleaved rANS (range asymmetric numeral systems; Duda, 2013) codec for blocks of token ids.

The id at index ``i`` is assigned to lane ``i % lanes``, and all lanes advance in one vectorised step.
Block layout (little-endian):

* header: magic bytes, frequency table checksum, number of ids, number of lanes, steps per segment;
* one checkpoint per segment: offset of its first word, checksum of its ids, and each lane's 64-bit state;
* payload: 32-bit words shared by all lanes, in decoding order.
"""

import struct
import zlib

import numpy as np

MAX_LANES = 1024
SEGMENT_STEPS = 512

_MAGIC = b"rNS1"
_HEADER = struct.Struct("<4sIQII")
_STATE_LOWER_BOUND = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


def normalise_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to frequencies that sum to a power of two. Every observed id gets at least 1."""
    counts = counts if counts.any() else np.ones_like(counts)
    total = 1 << max(20, len(counts).bit_length() + 1)
    observed = counts > 0
    frequencies = (counts / counts.sum() * (total - observed.sum())).astype(
        np.int64
    ) + observed
    frequencies[np.argmax(counts)] += total - frequencies.sum()
    return frequencies


class RansCodec:
    """Encodes and decodes blocks using a fixed frequency table."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype("<u8")
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )
        self.precision = len(self.id_of_slot).bit_length() - 1
        self.checksum = zlib.crc32(self.frequencies)

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode ``ids`` as one block. rANS is last-in, first-out, so they are processed in reverse."""
        n_lanes = min(MAX_LANES, max(1, len(ids) // SEGMENT_STEPS))
        id_matrix = (
            np.pad(ids, (0, -len(ids) % n_lanes), "edge")
            .astype("<u4")
            .reshape(-1, n_lanes)
        )
        checkpoints = np.zeros(
            -(-len(id_matrix) // SEGMENT_STEPS), _checkpoint_dtype(n_lanes)
        )
        states = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
        words = []
        n_words = 0
        for step in reversed(range(len(id_matrix))):
            frequency = self.frequencies[id_matrix[step]]
            if not frequency.all():
                raise ValueError("an id is missing from the frequency table")
            renorm_lanes = np.flatnonzero(states >= frequency << (63 - self.precision))
            words.append(states[renorm_lanes].astype("<u4"))
            states[renorm_lanes] >>= 32
            n_words += len(renorm_lanes)
            quotient, remainder = np.divmod(states, frequency)
            states = (
                (quotient << self.precision) + remainder + self.starts[id_matrix[step]]
            )
            if step % SEGMENT_STEPS == 0:
                checkpoints[step // SEGMENT_STEPS] = (
                    n_words,
                    zlib.crc32(id_matrix[step : step + SEGMENT_STEPS]),
                    states,
                )
        checkpoints["first_word"] = n_words - checkpoints["first_word"]
        header = _HEADER.pack(_MAGIC, self.checksum, len(ids), n_lanes, SEGMENT_STEPS)
        return b"".join([header, checkpoints.tobytes(), *reversed(words)])

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the ids in ``[start, stop)``, decoding and verifying only the segments that contain them."""
        try:
            magic, checksum, n_ids, n_lanes, segment_steps = _HEADER.unpack_from(block)
            if (magic, checksum) != (_MAGIC, self.checksum):
                raise ValueError("not a block of this frequency table")
            n_steps = -(-n_ids // n_lanes)
            ids_per_segment = n_lanes * segment_steps
            checkpoints = np.frombuffer(
                block,
                _checkpoint_dtype(n_lanes),
                -(-n_steps // segment_steps),
                _HEADER.size,
            )
            words = np.frombuffer(
                block, "<u4", offset=_HEADER.size + checkpoints.nbytes
            )
            stop = n_ids if stop is None else min(stop, n_ids)
            segments = [
                self._decode_segment(
                    checkpoints[index],
                    words,
                    min(segment_steps, n_steps - index * segment_steps),
                )
                for index in range(
                    start // ids_per_segment, -(-stop // ids_per_segment)
                )
            ]
        except (ValueError, ZeroDivisionError, struct.error) as error:
            raise CorruptBlockError(str(error)) from error
        return np.concatenate([np.empty(0, "<u4"), *segments])[
            start % ids_per_segment :
        ][: max(0, stop - start)]

    def _decode_segment(
        self, checkpoint: np.void, words: np.ndarray, n_steps: int
    ) -> np.ndarray:
        states = checkpoint["states"].copy()
        offset = int(checkpoint["first_word"])
        id_matrix = np.empty((n_steps, len(states)), "<u4")
        for step in range(n_steps):
            slots = states & (len(self.id_of_slot) - 1)
            id_matrix[step] = ids = self.id_of_slot[slots.view(np.int64)].astype(
                np.int64
            )
            states = (
                self.frequencies[ids] * (states >> self.precision)
                + slots
                - self.starts[ids]
            )
            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            states[renorm_lanes] = (states[renorm_lanes] << 32) | words[
                offset : (offset := offset + len(renorm_lanes))
            ]
        if zlib.crc32(id_matrix) != checkpoint["checksum"]:
            raise ValueError("the ids do not match their checksum")
        return id_matrix.ravel()


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("first_word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )
