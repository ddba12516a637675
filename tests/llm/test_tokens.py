"""Test token files and SentencePiece ids against the tokenizer libraries, and verify lossless round trips."""

import hashlib
import json
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spinney.llm import queries, rans, tokens, word_cache
from spinney.llm.sentence_pieces import PieceEncoder, decode_pieces, encode_pieces
from spinney.llm.token_files import read_token_files, write_token_files
from spinney.llm.words import split_words
from spinney.operators.frames import create_local_df
from tests.helpers import sql_rows
from tests.llm.corpus import (
    collect_multiset,
    make_docs_df,
    edge_case_docs,
    generate_prose,
    with_colliding_columns,
)

EDGE_CASE_CHARS = st.sampled_from(" \t\n\r\x0b\x0c\x1c\x85\xa0▁'.,~1aesthéΣİ\u0301")
TEXTS = st.text(EDGE_CASE_CHARS | st.characters(codec="utf-8"), max_size=60)


@pytest.fixture(scope="module")
def word_file():
    return tokens.resolve_vocabulary_path(queries.WORD_VOCABULARY_FILE)


@pytest.fixture(scope="module")
def piece_file():
    return tokens.resolve_vocabulary_path(queries.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def word_encoders(word_file):
    return tokens._build_text_encoder(
        Path(word_file).read_text(), np.dtype("<u2")
    ), Tokenizer.from_file(word_file)


@pytest.fixture(scope="module")
def piece_encoder(piece_file):
    return PieceEncoder(Path(piece_file).read_bytes())


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=400, deadline=None)
@given(text=TEXTS)
def test_wordwise_encoding_matches_full_text_encoding(word_encoders, text):
    encode_wordwise, tokenizer = word_encoders
    assert (
        encode_wordwise(pa.array([text.encode()])).ids.tolist()
        == reference_token_ids(tokenizer, text)[:-1]
    )


def test_whitespace_preserving_tokenizer_encodes_full_texts(word_file):
    tokenizer_json = Path(
        tokens.resolve_vocabulary_path("byte_bpe_50k.json")
    ).read_text()
    text = "two  blanks\n and a line"
    assert tokens._is_wordwise(json.loads(Path(word_file).read_text()))
    encoded = tokens._build_text_encoder(tokenizer_json, np.dtype("<u2"))(
        pa.array([text.encode()])
    )
    assert encoded.ids.tolist() == Tokenizer.from_str(tokenizer_json).encode(text).ids


def test_word_cache_stays_bounded_and_correct(monkeypatch):
    monkeypatch.setattr(word_cache, "MAX_CACHED_WORDS", 40)
    cache_misses = Counter()

    def encode_as_bytes(words):
        cache_misses.update(words)
        return word_cache.IdLists.of(words, np.dtype("u1"))

    cache = word_cache.WordCache(encode_as_bytes, np.dtype("u1"))
    cache.encode(split_words(pa.array([b"first"])))
    for seed in range(60):
        shared_prefix_words = [
            b"x" * size + suffix
            for size in (29 + seed % 4, 100)
            for suffix in (b"", b"\0", b"y")
        ]
        texts = [
            [b"first", *generate_prose(seed % 7, 10).encode().split()],
            [],
            shared_prefix_words,
        ]
        encoded = cache.encode(split_words(pa.array(map(b" ".join, texts))))
        assert encoded.as_bytes().to_pylist() == list(map(b"".join, texts))
        assert 0 < cache.n_words <= 40
    assert cache_misses[b"first"] == 1


@pytest.mark.parametrize("n_ids", [0, 1, 511, 1025, 700_001])
def test_blocks_round_trip_and_compress_near_entropy_bound(n_ids):
    ids = np.random.default_rng(8).zipf(1.2, n_ids) % 70_000
    counts = np.bincount(ids, minlength=70_000)
    codec = rans.RansCodec(rans.normalise_frequencies(counts))
    block = codec.encode(ids)
    assert np.array_equal(codec.decode(block), ids)
    for start, stop in [
        (0, 0),
        (3, 9),
        (n_ids // 2, n_ids + 5),
        (max(0, n_ids - 2), n_ids),
    ]:
        assert np.array_equal(codec.decode(block, start, stop), ids[start:stop])
    assert len(block) <= 1.04 * -np.log2(counts[ids] / max(n_ids, 1)).sum() / 8 + 100


def test_single_symbol_codec_round_trips_and_rejects_unknown_id():
    codec = rans.RansCodec(rans.normalise_frequencies(np.array([0, 5, 0])))
    assert codec.decode(codec.encode(np.ones(5000, int))).tolist() == [1] * 5000
    with pytest.raises(ValueError, match="missing"):
        codec.encode(np.array([1, 2]))


def test_corruption_is_detected_and_other_segments_stay_readable():
    ids = np.random.default_rng(9).integers(300, size=700_000)
    codec = rans.RansCodec(rans.normalise_frequencies(np.bincount(ids)))
    block = codec.encode(ids)
    # Corrupt bytes near the end of the block, which fall in the second segment.
    corrupted = block[:-5000] + bytes(8) + block[-4992:]
    assert np.array_equal(codec.decode(corrupted, 0, 1000), ids[:1000])
    for invalid_block in (corrupted, block[:-400], block[:10], b"what" + block[4:]):
        with pytest.raises(rans.CorruptBlockError):
            codec.decode(invalid_block)
    with pytest.raises(rans.CorruptBlockError):
        rans.RansCodec(rans.normalise_frequencies(np.ones(300, int))).decode(block)


def test_token_files_store_edge_cases_in_doc_id_order(
    spark, word_file, word_encoders, tmp_path
):
    docs = edge_case_docs() + [(100 + n, generate_prose(n, n)) for n in range(80)]
    output_dir = str(tmp_path / "tokens")
    docs_df = with_colliding_columns(make_docs_df(spark, docs))
    write_token_files(
        docs_df, output_dir, word_file, block_tokens=500, shard_tokens=30_000
    )
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = Counter(
        (doc_id, tuple(reference_token_ids(word_encoders[1], text)))
        for doc_id, text in docs
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in rows) == expected
    assert [row.doc_id for row in rows] == [
        *sorted(doc_id for doc_id, _ in docs if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in rows] == np.cumsum(
        [0] + [len(row.ids) for row in rows[:-1]]
    ).tolist()
    assert spark.read.parquet(f"{output_dir}/shards").count() > 1
    with pytest.raises(FileExistsError):
        write_token_files(make_docs_df(spark, docs), output_dir, word_file)


def test_token_report_matches_library(spark, tiny_dir, word_encoders):
    expected, start = Counter(), 0
    for doc_id, text in sql_rows(
        "SELECT doc_id, text FROM documents ORDER BY doc_id", tiny_dir
    ):
        ids = np.array(reference_token_ids(word_encoders[1], text), "<u4")
        expected[doc_id, start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    assert (
        collect_multiset(
            queries.token_file_round_trip(spark, tiny_dir),
            "doc_id",
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, max_size=4))
def test_bpe_merges_match_sentencepiece_library(piece_encoder, texts):
    processor = piece_encoder.library
    assert piece_encoder.encode_texts(texts).to_pylist() == [
        processor.encode(text) for text in texts
    ]
    assert [piece_encoder.merge(processor.normalize(text)) for text in texts] == [
        processor.encode(text) for text in texts
    ]


def test_merge_mismatch_raises(piece_file):
    encoder = PieceEncoder(Path(piece_file).read_bytes())
    del encoder.urgency["▁the"]
    with pytest.raises(ValueError, match="differently"):
        encoder.encode_texts(["fine", "in the second text"])


def test_sentencepiece_report_matches_library_on_edge_cases(
    spark, piece_file, tiny_dir, tmp_path
):
    docs = edge_case_docs() + sql_rows("SELECT doc_id, text FROM documents", tiny_dir)
    with_colliding_columns(make_docs_df(spark, docs)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    processor = SentencePieceProcessor(model_file=piece_file)
    encoded = [(doc_id, processor.encode(text or "")) for doc_id, text in docs]
    assert collect_multiset(
        queries.sentencepiece_round_trip(spark, str(tmp_path)), "*"
    ) == Counter(
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(processor.decode(ids) if ids else ""),
        )
        for doc_id, ids in encoded
    )


def test_decode_pieces_round_trips_and_handles_nulls(spark, piece_file):
    encoded_df = encode_pieces(
        with_colliding_columns(make_docs_df(spark, [(1, " a  漢😀\n"), (2, None)])),
        piece_file,
    )
    assert collect_multiset(
        decode_pieces(encoded_df, piece_file), "doc_id", "decoded"
    ) == Counter([(1, " a  漢😀\n"), (2, "")])
    null_ids_df = create_local_df(spark, [(None,), ([None, 1, 2],)], "ids array<int>")
    assert collect_multiset(decode_pieces(null_ids_df, piece_file), "decoded") == {
        ("",): 2
    }


def test_malformed_utf8_becomes_replacement_character(spark, piece_file):
    docs_df = spark.createDataFrame(pa.table({"text": [b"a\xffb"]})).selectExpr(
        "cast(text AS string) AS text"
    )
    assert (
        encode_pieces(docs_df, piece_file, round_trip=True).select("decoded").first()[0]
        == "a\ufffdb"
    )


def test_empty_tables(spark, word_file, piece_file, tmp_path):
    write_token_files(make_docs_df(spark, []), str(tmp_path / "none"), word_file)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
    assert encode_pieces(make_docs_df(spark, []), piece_file).count() == 0
