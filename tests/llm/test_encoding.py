"""Token files and pieces against the libraries' own encoding of whole texts."""

import os
import zlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from encore.llm import piece_codec, token_files

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES, BYTES = os.path.join(FOLDER, "piece_bpe_32k.model"), os.path.join(FOLDER, "byte_bpe_50k.json")
WHOLE = token_files.WordCachingTokenizer._whole
ODD = st.text(st.sampled_from(" \n\t ▁ab'stheing019.,é漢🙂\x00"), max_size=40)


@pytest.fixture(scope="module")
def codec():
    return piece_codec.PieceCodec(open(PIECES, "rb").read())


@settings(max_examples=600, deadline=None)
@given(ODD)
def test_pieces_equal_library(codec, text):
    assert codec.encode(text).tolist() == codec.library.encode(text)


def test_few_remembered_pairs_change_no_piece(monkeypatch):
    monkeypatch.setattr(piece_codec, "REMEMBERED_PAIRS", 8)
    codec = piece_codec.PieceCodec(open(PIECES, "rb").read())
    text = "The committee's unforeseeable reorganisation was, in hindsight, thoroughly mismanaged. " * 2
    assert codec.encode(text).tolist() == codec.library.encode(text)
    assert len(codec.fits) <= 4 and len(codec.fits.older) <= 4


def test_piece_documents(spark, docs, no_docs):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows = piece_codec.encode_documents(docs, PIECES, with_text=True).collect()
    own = {(r.doc_id, r.text) for r in docs.collect()}
    assert len(rows) == docs.count()
    assert {(r.doc_id, tuple(r.ids), r.decoded) for r in rows} == {
        (i, tuple(x := library.encode(t or "")), library.decode(x)) for i, t in own}
    decoded = piece_codec.decode_documents(piece_codec.encode_documents(docs, PIECES), PIECES)
    assert sorted(r.decoded for r in decoded.collect()) == sorted(r.decoded for r in rows)
    assert piece_codec.encode_documents(no_docs, PIECES).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return token_files.WordCachingTokenizer(open(BYTES).read())


@settings(max_examples=300, deadline=None)
@given(st.lists(ODD, min_size=1, max_size=4))
def test_words_equal_whole_texts(tokenizer, texts):
    whole = tokenizer.library.encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in tokenizer.encode(texts)] == [x.ids for x in whole]


def test_added_tokens_and_line_starts_equal_library(tokenizer):
    # Made-up texts with the tokenizer's own end marker, marks after letters and digits, and line breaks.
    texts = ["a <|endoftext|> b", "<|endoftext|>", "one.\nTwo,\nthree 4.\n5", "it's. it's", "x\n\ny.\r\nz", "é. ß!\n"]
    whole = tokenizer.library.encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in tokenizer.encode(texts)] == [x.ids for x in whole]


def test_known_words_are_not_encoded_again(monkeypatch):
    tokenizer = token_files.WordCachingTokenizer(open(BYTES).read())
    tokenizer.encode(["the some known words", "words %%% !!"])
    asked = []
    monkeypatch.setattr(tokenizer, "_whole", lambda texts: asked.extend(texts) or WHOLE(tokenizer, texts))
    # Made-up noise behind words, and a line break between two.
    text = "words known%%% words!! some\nwords some, known"
    assert tokenizer.encode([text])[0].tolist() == tokenizer.library.encode(text, add_special_tokens=False).ids
    assert not any(word in x for x in asked for word in ["some", "known", "words"])


@pytest.mark.parametrize("bits", [1, 5, 8, 15, 16, 17, 24, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2 ** bits, 999).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-999 * bits // 8)
    assert (token_files.unpack(packed, bits, 999) == ids).all()


def test_token_files(spark, docs, no_docs):
    tokenizer = Tokenizer.from_file(BYTES)
    manifest = token_files.write_token_files(docs, BYTES, end_id=2, shards=3)
    rows = token_files.token_file_index(manifest).orderBy("start").collect()
    own = docs.select("doc_id", "text").collect()
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in own), key=lambda i: -1 if i is None else i)
    texts, start = {r.doc_id: r.text or "" for r in own}, 0
    for r in rows:
        ids = np.array([*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    reader = token_files.PackedReader(manifest.first().uri)
    whole = reader.ids(0, reader.n_ids)
    assert (reader.ids(7, 19) == whole[7:19]).all() and len(whole) == reader.n_ids
    assert token_files.token_file_index(token_files.write_token_files(no_docs, BYTES, 2)).count() == 0
