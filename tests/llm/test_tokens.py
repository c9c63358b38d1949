"""Test the codec against the SentencePiece library, and packing against full-text tokenization and a naive packer."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from orderlake.llm.packing import (
    assemble_sequences,
    best_two_fit,
    fill_sequence,
    pack_pieces,
)
from orderlake.llm.piece_codec import PieceCodec, decode_documents, encode_documents
from orderlake.llm.shingles import split_words
from orderlake.llm.tokenizing import text_encoder, token_pieces, tokenizer_file
from orderlake.llm.word_cache import WordCache
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, make_text, to_multiset

TRICKY_TEXTS = [
    "  Two  spaces\n\tand it's 12.5% ▁ ﬁ é ́ ΟΔΟΣ 😀 <s> <|endoftext|>!",
    " " * 70 + "a" * 3000 + "=" * 99,
    "漢字\U00020000\x85\x1c  " * 3,
]


@pytest.fixture(scope="module")
def model_path() -> str:
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def codecs(model_path) -> tuple[PieceCodec, SentencePieceProcessor]:
    return PieceCodec(Path(model_path).read_bytes()), SentencePieceProcessor(
        model_file=model_path
    )


@settings(max_examples=60)
@given(st.lists(st.text() | st.text(" ▁\nthein=-*0é"), max_size=20))
def test_encode_matches_sentencepiece_for_arbitrary_text(codecs, texts):
    codec, reference = codecs
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
        reference.encode(text) for text in texts
    ]


def test_encode_documents_matches_sentencepiece_and_round_trips(
    spark, model_path, codecs
):
    rows = list(enumerate(TRICKY_TEXTS)) + EDGE_CASE_DOCUMENTS
    reference = codecs[1]
    encoded_df = encode_documents(documents(spark, rows), model_path)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, tuple(reference.encode(text)), "▁" not in text)
        for doc_id, text in texts
    ]
    assert to_multiset(
        (doc_id, tuple(ids), round_trip)
        for doc_id, ids, round_trip in encoded_df.collect()
    ) == to_multiset(expected)
    assert to_multiset(decode_documents(encoded_df, model_path)) == to_multiset(
        (doc_id, text.replace("▁", " ")) for doc_id, text in texts
    )


def test_decode_handles_null_special_and_invalid_ids(codecs):
    codec, reference = codecs
    word_ids = reference.encode("word")
    lead_byte_id = reference.piece_to_id("<0xC3>")
    ids = pa.array(
        [None, [], [1, *word_ids, 2], [lead_byte_id], [*word_ids, None, -1, 10**6]],
        pa.list_(pa.int32()),
    )
    assert codec.decode(ids).to_pylist() == [
        "",
        "",
        "word",
        "�",
        reference.decode([*word_ids, 0, 0, 0]),
    ]


def test_unigram_model_selects_highest_scoring_segmentation():
    # The vocabulary and its scores are synthetic.
    rng = random.Random(1)
    model = sentencepiece_model_pb2.ModelProto()
    model.pieces.add(piece="<unk>", type=model.SentencePiece.UNKNOWN)
    subwords = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(60)
    }
    for piece in sorted(subwords | set("▁abc")):
        model.pieces.add(piece=piece, score=-rng.randint(64, 640) / 64)
    texts = ["".join(rng.choices("aabbcc x", k=60)) for _ in range(200)]
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())
    assert PieceCodec(model.SerializeToString()).encode(
        pa.array(texts)
    ).to_pylist() == reference.encode(texts)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    texts = [*TRICKY_TEXTS, "", make_text(1, 900)]
    encode = text_encoder(tokenizer_json)
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    for _ in range(2):
        assert encode(pa.array(texts)).to_pylist() == [
            encoding.ids for encoding in expected
        ]


def test_per_word_encoding_matches_full_text_encoding_for_special_characters():
    tokenizer_json = Path(tokenizer_file("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    rng = random.Random(2)
    fragments = [
        *"aJIsté .,'1 \n\u030c\u0307\xa0Σ",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "'ll",
        "LL",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert text_encoder(tokenizer_json)(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_word_cache_encodes_all_words_when_at_capacity():
    cache = WordCache(
        lambda words: pa.array(map(list, words.to_pylist()), pa.list_(pa.int32())),
        capacity=60,
    )
    for text in ["a b a", "c d e f g h i j a", "j a k"]:
        assert cache.encode(*split_words(pa.array([text]))).to_pylist() == [
            list(text.replace(" ", "").encode())
        ]


def test_fill_sequence_replaces_smallest_piece_with_better_fitting_pair():
    assert fill_sequence(np.bincount([60, 30, 21, 19], minlength=101)) == [60, 21, 19]
    assert fill_sequence(np.bincount([60, 30, 20, 20], minlength=101)) == [60, 20, 20]
    assert fill_sequence(np.bincount([60, 30, 20, 21], minlength=101)) == [60, 30]
    assert fill_sequence(np.bincount([60, 30, 15, 15], minlength=101)) == [60, 30]


def test_best_two_fit_matches_sequential_packing():
    for seed in range(20):
        lengths = np.random.default_rng(seed).integers(5, 40, 400).tolist()
        counts = np.bincount(lengths, minlength=65)
        expected = []
        while counts.any():
            expected.append(fill_sequence(counts))
            np.subtract.at(counts, expected[-1], 1)
        plan = best_two_fit(Counter(lengths), 64)
        layouts = [
            list(layout.elements())
            for layout, repeat_count in plan
            for _ in range(repeat_count)
        ]
        assert (
            layouts == expected
            and max(map(sum, layouts)) <= 64
            and sorted(sum(layouts, [])) == sorted(lengths)
        )


def test_packed_sequences_contain_every_token_once_without_gaps(spark):
    path = tokenizer_file("word_bpe_49k.json")
    rows = [(seed, make_text(seed, seed % 40)) for seed in range(300)]
    rows += EDGE_CASE_DOCUMENTS + [(400, "a " * 127), (401, "a " * 128)]
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 128, tuple(ids[start : start + 128]))
            for start in range(0, len(ids), 128)
        ]
    packed_df = pack_pieces(token_pieces(documents(spark, rows), path, 128, 0), 128)
    sequences = assemble_sequences(packed_df).collect()
    actual = []
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.length <= 128
        actual += [
            (part.doc_id, part.piece, tuple(ids[part.offset :][: part.length]))
            for part in sequence.pieces
        ]
    assert to_multiset(actual) == to_multiset(expected)
    assert (
        len(sequences) <= 1.005 * sum(sequence.length for sequence in sequences) / 128
    )


def test_pack_pieces_rejects_oversized_piece(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )


def test_empty_input_returns_no_rows(spark, model_path):
    empty_df = documents(spark, [])
    assert (
        decode_documents(encode_documents(empty_df, model_path), model_path).collect()
        == []
    )
    assert (
        pack_pieces(
            token_pieces(empty_df, tokenizer_file("word_bpe_49k.json"), 128, 0), 128
        ).collect()
        == []
    )
