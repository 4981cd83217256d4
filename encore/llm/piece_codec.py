"""SentencePiece encoding by a table of prefixes.

In a byte-pair encoding every prefix of a text has exactly one last piece.  An automaton over the
vocabulary lists the pieces that end at each position; the last piece there is the one that may stand
after the last piece of the prefix before it.  Whether two pieces may stand side by side depends on
these two alone: they may if encoding their joined text gives them back.  From the table the ids are
read backwards.  Unlike merging, this takes linear time on texts without spaces.

No piece crosses from one word into the next, so texts are cut into words and repeated words are
encoded once per process.
"""

from __future__ import annotations

import hashlib
import re
import sys
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from encore.llm.common import worker_object

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = "▁"
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Words remembered by a process, in two halves: the older half goes when the newer one is full.
REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 40
# Pairs of pieces remembered by a process, in two halves likewise.
REMEMBERED_PAIRS = 500_000
# Characters of text turned into one Arrow batch of ids.
BATCH_CHARS = 4_000_000


class _Words(dict):
    """Ids of words as packed 32-bit integers; encodes a word when it is first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode, self.older = encode, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self.encode(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS // 2:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class _Pairs(dict):
    """Whether two pieces, numbered ``left * n + right``, may stand side by side."""

    def __init__(self, codec: PieceCodec):
        self.codec, self.older = codec, {}

    def __missing__(self, pair: int) -> bool:
        fits = self.older.get(pair)
        if fits is None:
            left, right = divmod(pair, len(self.codec.pieces))
            fits = self.codec.merged(self.codec.pieces[left] + self.codec.pieces[right]) == [left, right]
        if len(self) >= REMEMBERED_PAIRS // 2:
            self.older = dict(self)
            self.clear()
        self[pair] = fits
        return fits


class PieceCodec:
    """Encoder and decoder for a byte-pair SentencePiece model without user-defined symbols."""

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = {i for i in range(lib.vocab_size())
                   if lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i)}
        self.pieces = [lib.id_to_piece(i) for i in range(lib.vocab_size())]
        self.lengths = [len(p) for p in self.pieces]
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        self.scores = [lib.get_score(i) for i in range(lib.vocab_size())]
        if any(SPACE in p.lstrip(SPACE) for p in self.ids) or not all(c in self.ids for p in self.ids for c in p):
            raise ValueError("a piece spans two words, or has a character that is no piece itself")
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.has_bytes = lib.is_byte(self.bytes[0])
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.fits = _Pairs(self)
        self.words = _Words(lambda word: array("i", self.encode_word(word)).tobytes())
        self.marked_words = _Words(lambda word: array("i", self.encode_word(SPACE + word)).tobytes())

    def merged(self, text: str) -> list[int]:
        """Ids of ``text`` by merging the best neighbours again and again; for short texts only."""
        parts = list(text)
        while True:
            joined = [(-self.scores[i], k) for k in range(len(parts) - 1)
                      if (i := self.ids.get(parts[k] + parts[k + 1])) is not None]
            if not joined:
                return [self.ids[p] for p in parts]
            k = min(joined)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one stretch of normalised text that starts at a word's beginning."""
        # last[i]: the last piece of the prefix that ends with character i; -1 if there is none, as
        # before the word (index -1) and at a character that is no piece.
        last, lengths, fits, n = [-1] * (len(word) + 1), self.lengths, self.fits, len(self.pieces)
        for end, piece in self.automaton.iter(word):
            if last[end] < 0:
                before = last[end - lengths[piece]]
                if before < 0 or fits[before * n + piece]:
                    last[end] = piece
        out: list[int] = []
        i = len(word) - 1
        while i >= 0:
            if (piece := last[i]) >= 0:
                out.append(piece)
                i -= lengths[piece]
                continue
            if self.has_bytes:
                out.extend(self.bytes[b] for b in reversed(word[i].encode()))
            elif not out or out[-1] != self.library.unk_id():
                out.append(self.library.unk_id())
            i -= 1
        return out[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``, the same as the library's ``encode`` gives."""
        text = self.library.normalize(text)
        if text[:1] == SPACE and SPACE * 2 not in text:
            ids = map(self.marked_words.__getitem__, text[1:].split(SPACE))
        else:
            ids = map(self.words.__getitem__, _WORDS.findall(text))
        return np.frombuffer(b"".join(ids), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


def _encoded(batches: Iterator[pa.RecordBatch], model: bytes, with_text: bool) -> Iterator[pa.RecordBatch]:
    codec = worker_object(f"piece-codec-{hashlib.sha256(model).hexdigest()}", lambda: PieceCodec(model))
    for batch in batches:
        texts, start, chars = batch.column("text").to_pylist(), 0, 0
        for end, text in enumerate(texts, 1):
            chars += len(text or "")
            if chars < BATCH_CHARS and end < len(texts):
                continue
            ids = [codec.encode(t or "") for t in texts[start:end]]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            columns = [batch.column("doc_id")[start:end], pa.ListArray.from_arrays(offsets, np.concatenate(ids))]
            names = ["doc_id", "ids"]
            if with_text:
                columns.append(pa.array([codec.decode(x) for x in ids], pa.string()))
                names.append("decoded")
            yield pa.RecordBatch.from_arrays(columns, names)
            start, chars = end, 0


def encode_documents(docs: DataFrame, model_file: str, with_text: bool = False) -> DataFrame:
    """Token ids of every whole text, and with ``with_text`` also what they decode to.

    Takes ``docs`` (doc_id, text) and the path of a model file that the driver can read; other columns
    are ignored.  Returns one row per input row: doc_id, ids and, if asked for, decoded.  Null and
    empty texts have no ids and decode to an empty text.
    """
    model = Path(model_file).read_bytes()
    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    if with_text:
        schema = schema.add("decoded", T.StringType())
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _encoded(batches, model, with_text), schema)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Texts of ``encoded`` (doc_id, ids), as (doc_id, decoded); null ids decode to an empty text."""
    model = Path(model_file).read_bytes()
    schema = T.StructType([encoded.schema["doc_id"], T.StructField("decoded", T.StringType())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            texts = [library.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, schema)
