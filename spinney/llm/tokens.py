"""Tokenize text with the tokenizers library, caching token ids so each distinct word is encoded only once."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from spinney.llm.documents import text_or_empty
from spinney.llm.tasks import make_sliced_udf
from spinney.llm.word_cache import IdLists, WordCache
from spinney.llm.words import split_words

END_ID = 1
_WORDS_PER_LINE = 128
_SEPARATOR = b"~"

# Normalizers that process each word independently, and split patterns that drop all whitespace.
_WORDWISE_NORMALIZERS = ("NFC", "NFD", "Lowercase")
_WHITESPACE_DROPPING_SPLITS = (
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
)


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder) / name)


def valid_utf8_text() -> Column:
    """Return the text column with malformed UTF-8 replaced, since tokenizers require valid Unicode."""
    return make_valid_utf8(text_or_empty())


def token_id_dtype(n_ids: int) -> np.dtype:
    return np.dtype("<u2" if n_ids <= 1 << 16 else "<u4")


class TextEncoder:
    """Encode text with a ``tokenizer.json`` that is read once and broadcast, so executors do not need the file.

    ``end_id`` is appended to every text, so a null or empty text yields only that id. Truncation and padding
    are disabled. Tokenizers that may depend on context across whitespace encode whole texts, bypassing the cache.
    """

    def __init__(
        self, spark: SparkSession, tokenizer_file: str, end_id: int = END_ID
    ) -> None:
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.spark, self.end_id = spark, end_id
        self.n_ids = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self.dtype = token_id_dtype(self.n_ids)
        self._definition = spark.sparkContext.broadcast(definition)

    def packed_ids(self) -> Column:
        """Return the token ids of ``text`` as the raw bytes of a ``dtype`` array."""
        return self._column(IdLists.as_bytes, "binary")

    def ids(self) -> Column:
        return self._column(IdLists.as_lists, "array<int>")

    def count(self) -> Column:
        return self._column(lambda encoded: pa.array(encoded.lengths), "long")

    def _column(
        self, to_arrow: Callable[[IdLists], pa.Array], return_type: str
    ) -> Column:
        definition = self._definition
        dtype = self.dtype
        end_id = self.end_id

        def append_end_id(encoded: IdLists) -> IdLists:
            return IdLists(
                np.insert(encoded.ids, np.cumsum(encoded.lengths), end_id),
                encoded.lengths + 1,
            )

        def init_encoder() -> Callable[[pa.Array], pa.Array]:
            encode = _build_text_encoder(definition.value, dtype)
            return lambda texts: to_arrow(append_end_id(encode(texts)))

        return make_sliced_udf(self.spark, init_encoder, return_type)(
            valid_utf8_text().cast("binary")
        )


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count including the end token."""
    return docs.withColumn(
        "n_tokens", TextEncoder(docs.sparkSession, tokenizer_file).count()
    )


def _build_text_encoder(
    definition: str, dtype: np.dtype
) -> Callable[[pa.Array], IdLists]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    is_wordwise = _is_wordwise(json.loads(definition))
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[bytes]) -> IdLists:
        encodings = tokenizer.encode_batch_fast(
            list(map(bytes.decode, texts)), add_special_tokens=False
        )
        return IdLists.of([encoding.ids for encoding in encodings], dtype)

    if not is_wordwise:
        return lambda texts: encode(texts.to_pylist())
    separator_ids = encode([_SEPARATOR]).ids

    def encode_line(words: list[bytes]) -> IdLists:
        """Encode words as one delimited line (twice as fast), or individually if any contains the separator."""
        ids = encode([(b" %s " % _SEPARATOR).join([*words, b""])]).ids
        is_separator = ids == separator_ids[0]
        if np.count_nonzero(is_separator) != len(words):
            return encode(words)
        return IdLists(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )

    def encode_words(words: list[bytes]) -> IdLists:
        starts = range(0, len(words), _WORDS_PER_LINE)
        return IdLists.joined(
            [encode_line(words[start : start + _WORDS_PER_LINE]) for start in starts]
        )

    cache = WordCache(encode_words if len(separator_ids) == 1 else encode, dtype)
    return lambda texts: cache.encode(split_words(texts))


def _is_wordwise(definition: dict) -> bool:
    """Return whether encoding word by word is guaranteed to give the same ids as encoding the whole text."""
    normalizer = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    collapse_whitespace_step = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    drops_whitespace = first_step.get("type") in ("Whitespace", "WhitespaceSplit") or (
        (first_step.get("behavior"), first_step.get("invert")) == ("Removed", True)
        and first_step["pattern"].get("Regex") in _WHITESPACE_DROPPING_SPLITS
    )
    return bool(
        drops_whitespace
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            step["type"] in _WORDWISE_NORMALIZERS or step == collapse_whitespace_step
            for step in normalizers
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )
