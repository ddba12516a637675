"""SentencePiece encoding (BPE models only) and decoding.

Adjacent symbols whose concatenation is in the vocabulary are merged from a priority queue, highest
score first and leftmost on ties. If no piece in the vocabulary crosses a word boundary, each distinct
word is encoded once and cached. In every Arrow batch, all newly encoded words and one full text are
validated against the sentencepiece library; any mismatch fails the job.
"""

import re
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from sentencepiece import SentencePieceProcessor

from spinney.llm.documents import expand_struct
from spinney.llm.tasks import make_sliced_udf
from spinney.llm.tokens import token_id_dtype, valid_utf8_text
from spinney.llm.word_cache import IdLists, WordCache
from spinney.llm.words import (
    WordBatch,
    to_binary_array,
    flatten_binary_array,
    dictionary_encode_words,
)

# SentencePiece represents a space as U+2581.
_SPACE_MARKER = "▁"
_CROSS_WORD_PIECE_PATTERN = re.compile(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}")

# Protobuf fields appended to a serialised model override its settings. These clear the normaliser's
# character map and disable add_dummy_prefix and remove_extra_whitespaces.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def encode_pieces(
    docs: DataFrame, model_file: str, *, round_trip: bool = False
) -> DataFrame:
    """Tokenise each text into ``ids``, without BOS or EOS. With ``round_trip``, also add the ``decoded`` text.

    Null and empty texts produce no ids and decode to the empty string. Malformed UTF-8 is replaced with
    U+FFFD. Each row is encoded independently and in full, regardless of its id. The model is read once
    and broadcast.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def init_encoder() -> Callable[[pa.Array], pa.Array]:
        encoder = PieceEncoder(model.value)

        def encode(texts: pa.Array) -> pa.Array:
            fields = {"ids": encoder.encode_texts(texts.to_pylist())}
            if round_trip:
                fields["decoded"] = _decode(encoder.library, fields["ids"])
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return encode

    return_type = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return expand_struct(
        docs,
        make_sliced_udf(docs.sparkSession, init_encoder, return_type)(
            valid_utf8_text()
        ),
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into ``decoded``. Null lists count as empty, null ids are skipped, and invalid ids raise."""
    model = df.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def init_decoder() -> Callable[[pa.Array], pa.Array]:
        processor = SentencePieceProcessor(model_proto=model.value)
        return lambda ids: _decode(processor, ids)

    decode_udf = make_sliced_udf(
        df.sparkSession,
        init_decoder,
        "string",
        lambda ids: 4 * pc.list_value_length(ids).to_numpy(),
    )
    ids = coalesce(
        array_compact(col("ids").cast("array<int>")), array().cast("array<int>")
    )
    return df.withColumn("decoded", decode_udf(ids))


def _decode(processor: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    return pa.array(
        [
            processor.decode(row.values.to_numpy().tolist()) if len(row) else ""
            for row in ids
        ],
        pa.string(),
    )


class PieceEncoder:
    """BPE encoder for one model. The sentencepiece library normalises the text using the model's settings."""

    def __init__(self, model: bytes) -> None:
        self.library = processor = SentencePieceProcessor(model_proto=model)
        vocab_ids = range(processor.vocab_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self.ids = {
            processor.id_to_piece(id_): id_
            for id_ in vocab_ids
            if not any(check(id_) for check in special_checks)
        }
        self.urgency = {
            piece: -processor.get_score(id_) for piece, id_ in self.ids.items()
        }
        self.byte_ids = [id_ for id_ in vocab_ids if processor.is_byte(id_)]
        self.by_word = not any(map(_CROSS_WORD_PIECE_PATTERN.search, self.ids))
        self.cache = WordCache(
            self._checked_merges, token_id_dtype(processor.vocab_size())
        )
        self.word_library = SentencePieceProcessor(
            model_proto=model + _IDENTITY_NORMALIZER_SPEC
        )

    def encode_texts(self, texts: list[str]) -> pa.ListArray:
        ids = self.cache.encode(
            self._words(pa.array(map(self.library.normalize, texts), pa.string()))
        ).as_lists()
        if not self.byte_ids:
            ids = self._without_repeated_unknowns(ids)
        if texts and ids[0].as_py() != self.library.encode(texts[0]):
            raise ValueError(
                f"the sentencepiece library encodes {texts[0][:80]!r} differently"
            )
        return ids

    def merge(self, word: str) -> list[int]:
        """Apply BPE merges to normalised text and return its token ids. Symbols are indexed by start position."""
        priority, end = self.urgency, len(word)
        next_pos = list(range(1, end + 2))
        prev_pos = list(range(-1, end))
        heap = [
            (priority[pair], pos, pos + 2)
            for pos in range(end - 1)
            if (pair := word[pos : pos + 2]) in priority
        ]
        heapify(heap)
        while heap:
            _, left, stop = heappop(heap)
            right = next_pos[left]
            if not 0 < right < stop or next_pos[right] != stop:
                continue
            next_pos[left], next_pos[right], prev_pos[stop] = stop, 0, left
            if left and (pair := word[prev_pos[left] : stop]) in priority:
                heappush(heap, (priority[pair], prev_pos[left], stop))
            if stop < end and (pair := word[left : next_pos[stop]]) in priority:
                heappush(heap, (priority[pair], left, next_pos[stop]))

        ids, pos = [], 0
        while pos < end:
            symbol = word[pos : (pos := next_pos[pos])]
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            elif self.byte_ids:
                ids += [self.byte_ids[byte] for byte in symbol.encode()]
            elif ids[-1:] != [self.library.unk_id()]:
                ids.append(self.library.unk_id())
        return ids

    def _words(self, normalized: pa.Array) -> WordBatch:
        """Split texts before each run of spaces, unless a piece could cross a word boundary."""
        data, text_offsets = flatten_binary_array(normalized)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self.by_word:
            first, second, third = _SPACE_MARKER.encode()
            spaces = np.flatnonzero(
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[spaces[np.diff(spaces, prepend=-4) != 3]] = True
        word_offsets = np.flatnonzero(is_boundary)
        return dictionary_encode_words(
            to_binary_array(data, word_offsets), word_offsets[:-1], text_offsets
        )

    def _checked_merges(self, utf8_words: list[bytes]) -> IdLists:
        words = list(map(bytes.decode, utf8_words))
        actual = list(map(self.merge, words))
        expected = self.word_library.encode(words, num_threads=1)
        if actual != expected:
            word = next(
                word
                for word, ids, ref_ids in zip(words, actual, expected, strict=True)
                if ids != ref_ids
            )
            raise ValueError(
                f"the sentencepiece library encodes {word[:80]!r} differently; is this a BPE model?"
            )
        return IdLists.of(actual, self.cache.dtype)

    def _without_repeated_unknowns(self, ids: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown ids into one, even across words, for models without byte fallback."""
        unk_id = self.library.unk_id()
        rows = [row.values.to_numpy() for row in ids]
        return pa.array(
            [row[(row != unk_id) | (np.diff(row, prepend=-1) != 0)] for row in rows],
            ids.type,
        )
