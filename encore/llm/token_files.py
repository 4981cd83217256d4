"""Token ids of a corpus in bit-packed files.

A file holds the ids of consecutive documents, each id in as many bits as the largest id of the
vocabulary needs.  Ids are packed in blocks of equal length; the offsets of the blocks, the document
ids and the documents' ends stand behind them, so any stretch of tokens can be read and unpacked on
its own with a few array operations:

    magic, bits | block, block, ... | block offsets | document ids | document ends | counts

All numbers are little-endian.
"""

from __future__ import annotations

import hashlib
import json
import re
import string
import struct
import sys
import uuid
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain, compress, islice
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm.common import stage_table, worker_object
from encore.session import new_run_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAGIC = b"PACKIDS1"
BLOCK_IDS = 1 << 16
_HEAD = "<8sQ"
_COUNTS = "<QQQQ"  # ids, documents, documents without an id, where the offsets begin
# Characters tokenized, and ids read back, at once.
BATCH_CHARS = 4_000_000
BATCH_IDS = 4_000_000
# Words remembered by a process, in two halves: the older half goes when the newer one is full.
REMEMBERED_WORDS = 1_200_000
WORDS_AT_ONCE = 10_000
# A space with a non-space on either side always starts a new word of a byte-level tokenizer.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_SPACE = re.compile(r"\s")
# An apostrophe can belong to the letters after it.
_MARKS = string.punctuation.replace("'", "")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first."""
    raw = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return raw[:, :bits // 8].tobytes()
    return np.packbits(np.unpackbits(raw, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids packed in ``data``."""
    raw = np.frombuffer(data, dtype=np.uint8)
    wide = np.zeros((n, 4), dtype=np.uint8)
    if bits % 8 == 0:
        wide[:, :bits // 8] = raw[:n * bits // 8].reshape(n, -1)
    else:
        single = np.zeros((n, 32), dtype=np.uint8)
        single[:, :bits] = np.unpackbits(raw, count=n * bits, bitorder="little").reshape(n, bits)
        wide = np.packbits(single, axis=1, bitorder="little")
    return wide.view("<u4").ravel()


class PackedWriter:
    """Writes one file, block by block."""

    def __init__(self, stream, bits: int):
        self.stream, self.bits = stream, bits
        self.rest, self.offsets, self.at, self.n_ids = np.empty(0, np.uint32), [], struct.calcsize(_HEAD), 0
        self.names, self.ends, self.unnamed = array("q"), array("Q"), 0
        stream.write(struct.pack(_HEAD, MAGIC, bits))

    def _block(self, ids: np.ndarray) -> None:
        self.offsets.append(self.at)
        self.at += self.stream.write(pack(ids, self.bits))

    def add(self, doc_ids: list[int | None], ids: list[np.ndarray]) -> None:
        """Append documents; those without an id must come first."""
        for name, own in zip(doc_ids, ids):
            self.n_ids += len(own)
            self.unnamed += name is None
            self.names.append(name or 0)
            self.ends.append(self.n_ids)
        pending = np.concatenate([self.rest, *ids])
        whole = len(pending) // BLOCK_IDS * BLOCK_IDS
        for i in range(0, whole, BLOCK_IDS):
            self._block(pending[i:i + BLOCK_IDS])
        self.rest = pending[whole:]

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        for part in (np.array(self.offsets, "<u8"), np.array(self.names, "<i8"), np.array(self.ends, "<u8")):
            self.stream.write(part.tobytes())
        self.stream.write(struct.pack(_COUNTS, self.n_ids, len(self.names), self.unnamed, self.at))
        self.stream.close()


class PackedReader:
    """Random access to one file."""

    def __init__(self, uri: str):
        fs, path = pafs.FileSystem.from_uri(uri)
        self.file = fs.open_input_file(path)
        magic, self.bits = struct.unpack(_HEAD, self.file.read_at(struct.calcsize(_HEAD), 0))
        end = self.file.size() - struct.calcsize(_COUNTS)
        self.n_ids, n_docs, unnamed, at = struct.unpack(_COUNTS, self.file.read_at(struct.calcsize(_COUNTS), end))
        if magic != MAGIC:
            raise ValueError(f"{uri} is no file of packed ids")
        index = np.frombuffer(self.file.read_at(end - at, at), "<u8")
        self.offsets = np.append(index[:len(index) - 2 * n_docs], at)
        self.doc_ids = [None] * unnamed + index[len(index) - 2 * n_docs:][:n_docs].view("<i8").tolist()[unnamed:]
        self.ends = index[len(index) - n_docs:].astype(np.int64)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` of the file; only the blocks that hold them are read."""
        if end <= start:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK_IDS, (end - 1) // BLOCK_IDS
        parts = []
        for k in range(first, last + 1):
            n = min(BLOCK_IDS, self.n_ids - k * BLOCK_IDS)
            data = self.file.read_at(int(self.offsets[k + 1] - self.offsets[k]), int(self.offsets[k]))
            parts.append(unpack(data, self.bits, n))
        return np.concatenate(parts)[start - first * BLOCK_IDS:end - first * BLOCK_IDS]


class WordCachingTokenizer:
    """A tokenizer of the ``tokenizers`` library that encodes repeated words once.

    A byte-level tokenizer treats words apart, so its ids for a text are those of the words in turn.
    Other kinds of tokenizer, and texts that hold one of the tokenizer's added tokens, go through the
    library whole.
    """

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        kind = json.loads(definition)
        split = kind.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not kind.get("normalizer"))
        self.added = [token["content"] for token in kind.get("added_tokens") or []]
        # Ids of words by what stands before them: a space, or nothing (also after a line break).
        self.known: dict[str, dict[str, bytes]] = {" ": {}, "": {}}
        self.older: dict[str, dict[str, bytes]] = {" ": {}, "": {}}
        self.line_break = self._whole(["\n"])[0]

    def _whole(self, texts: list[str]) -> list[bytes]:
        """Ids the library gives for each text."""
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _ask(self, words: list[str], before: str) -> dict[str, bytes]:
        """What the library gives for ``words``, which hold no white space.

        It takes far longer for many short texts than for a long one.  So the words go through it in
        one text: a line break between two of them is always a token of its own.
        """
        found = {}
        for i in range(0, len(words), WORDS_AT_ONCE):
            some = words[i:i + WORDS_AT_ONCE]
            raw = self._whole(["\n".join(before + w for w in some)])[0]
            cuts = np.flatnonzero(np.frombuffer(raw, np.uint32) == np.frombuffer(self.line_break, np.uint32)[0]).tolist()
            ends = [*cuts, len(raw) // 4]
            found.update(zip(some, (raw[4 * a:4 * b] for a, b in zip([0, *(c + 1 for c in cuts)], ends))))
        return found

    def _ids_of(self, words: list[str], before: str) -> list[bytes]:
        """Ids of every one of ``words``."""
        found = list(map(self.known[before].get, words))
        if None in found:
            new = self._learn({word for word, ids in zip(words, found) if ids is None}, before)
            found = [new[word] if ids is None else ids for word, ids in zip(words, found)]
        return found

    def _learn(self, words: set[str], before: str) -> dict[str, bytes]:
        """Ids of ``words``, most of which are made of parts known already.

        A line break between two words, and the marks that end a word of letters, are tokens of their own.
        Words joined by line breaks hardly ever come again, so only their parts are remembered.
        """
        older = self.older[before]
        kept = {word: older[word] for word in words if word in older}
        lines, marked, spaced, plain = {}, {}, [], []
        for word in words.difference(kept):
            if word.isalpha():
                plain.append(word)
            elif not word or _SPACE.search(word):
                parts = word.split("\n")
                if all(parts) and not any(map(_SPACE.search, parts)):
                    lines[word] = parts
                else:
                    spaced.append(word)
            else:
                stem = word.rstrip(_MARKS)
                # Letters added to Unicode lately may be none to the library, so only old ones count.
                if len(stem) < len(word) and "A" <= stem[-1:] <= "\u024f" and stem[-1].isalpha():
                    marked[word] = stem
                else:
                    plain.append(word)
        kept.update(self._ask(plain, before))
        self.known[before].update(kept)
        if marked:
            marks = self._ids_of([word[len(stem):] for word, stem in marked.items()], "")
            joined = dict(zip(marked, map(add, self._ids_of(list(marked.values()), before), marks)))
            self.known[before].update(joined)
            kept.update(joined)
        if lines:
            starts = self._ids_of([parts[0] for parts in lines.values()], before)
            rest = iter(self._ids_of([part for parts in lines.values() for part in parts[1:]], ""))
            for (word, parts), start in zip(lines.items(), starts):
                kept[word] = self.line_break.join([start, *islice(rest, len(parts) - 1)])
        if spaced:
            kept.update(zip(spaced, self._whole([before + word for word in spaced])))
        return kept

    def _encode_words(self, words: pa.Array, counts: np.ndarray) -> list[np.ndarray]:
        """Ids of texts given as the words between their spaces: the first ``counts[0]`` words are the first text's."""
        ends = np.cumsum(counts)
        later = np.ones(len(words), bool)
        later[ends - counts] = False  # every word but a text's first has a space before it
        spaced = words.filter(pa.array(later)).dictionary_encode()
        # Through NumPy, as to_pylist makes an Arrow object of every word first.
        parts = self._ids_of(spaced.dictionary.to_numpy(zero_copy_only=False).tolist(), " ")
        of_word = np.empty(len(words), np.int64)
        of_word[later] = spaced.indices.to_numpy()
        of_word[~later] = len(parts) + np.arange(len(counts))
        parts += self._ids_of(words.filter(pa.array(~later)).to_numpy(zero_copy_only=False).tolist(), "")

        # Arrow lays the ids of the words taken end to end.
        taken = pa.array(parts, pa.large_binary()).take(pa.array(of_word))
        _, offsets, data = taken.buffers()
        filled = np.frombuffer(offsets, np.int64)[ends] // 4
        return np.split(np.frombuffer(data, np.uint32, filled[-1]), filled[:-1])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text, the same as the library gives for it."""
        whole = [i for i, t in enumerate(texts) if not self.by_word or any(token in t for token in self.added)]
        found = {i: np.frombuffer(ids, np.uint32) for i, ids in zip(whole, self._whole([texts[i] for i in whole]))} if whole else {}
        if sum(map(len, self.known.values())) > REMEMBERED_WORDS // 2:
            self.older, self.known = self.known, {" ": {}, "": {}}
        rest = [i for i in range(len(texts)) if i not in found]
        if not rest:
            return [found[i] for i in range(len(texts))]
        split = pc.split_pattern(pa.array([texts[i] for i in rest], pa.large_string()), " ")
        words, counts = split.flatten(), pc.list_value_length(split).to_numpy()
        # Where a space stands beside other white space, it need not start a word.
        sizes = pc.binary_length(pc.utf8_trim_whitespace(words)).to_numpy()
        beside = np.logical_or.reduceat((sizes == 0) | (sizes < pc.binary_length(words).to_numpy()), np.cumsum(counts) - counts)
        if not beside.all():
            found.update(zip(compress(rest, ~beside), self._encode_words(
                words.filter(pa.array(np.repeat(~beside, counts))) if beside.any() else words, counts[~beside])))
        if beside.any():
            odd = list(compress(rest, beside))
            own = [_BETWEEN_WORDS.split(texts[i]) for i in odd]
            found.update(zip(odd, self._encode_words(pa.array(list(chain(*own)), pa.large_string()), np.array(list(map(len, own))))))
        return [found[i] for i in range(len(texts))]


def _write_shard(batches: Iterator[pa.RecordBatch], definition: str, folder: str, end_id: int) -> Iterator[pa.RecordBatch]:
    tokenizer = worker_object(f"tokenizer-{hashlib.sha256(definition.encode()).hexdigest()}",
                              lambda: WordCachingTokenizer(definition))
    bits = max(tokenizer.library.get_vocab_size(with_added_tokens=True) - 1, end_id).bit_length()
    writer, shard = None, TaskContext.get().partitionId()
    # Every attempt has a file of its own; the manifest names that of the attempt that counts.
    uri = f"{folder}/{shard:06d}-{uuid.uuid4().hex}.ids"
    for batch in batches:
        names, texts, start, chars = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), 0, 0
        for end, text in enumerate(texts, 1):
            chars += len(text or "")
            if chars < BATCH_CHARS and end < len(texts):
                continue
            if writer is None:
                fs, path = pafs.FileSystem.from_uri(uri)
                fs.create_dir(path.rpartition("/")[0], recursive=True)
                writer = PackedWriter(fs.open_output_stream(path), bits)
            found = tokenizer.encode([t or "" for t in texts[start:end]])
            writer.add(names[start:end], [np.append(x, np.uint32(end_id)) for x in found])
            start, chars = end, 0
    if writer is not None:
        writer.close()
        yield pa.RecordBatch.from_pydict({"shard": [shard], "uri": [uri], "n_ids": [writer.n_ids]},
                                         pa.schema({"shard": pa.int32(), "uri": pa.string(), "n_ids": pa.int64()}))


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, shards: int | None = None) -> DataFrame:
    """Tokenize every whole text and write the ids in ascending order of doc_id.

    Takes ``docs`` (doc_id, text) and the path of a tokenizer definition that the driver can read;
    other columns are ignored.  ``end_id`` closes each document; a null or empty text is that id alone.
    Rows without a doc_id come first; rows that share one are ordered by their text.  Returns the
    manifest: shard, uri, n_ids and start, the number of ids in all files before.
    """
    definition = Path(tokenizer_file).read_text()
    folder = new_run_dir(docs.sparkSession, "token-files") + "/data"
    order = ["doc_id", F.xxhash64("text"), "text"]
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_docs = docs.select("doc_id", "text").repartitionByRange(shards, *order[:2]).sortWithinPartitions(*order)
    manifest = stage_table(sorted_docs.mapInArrow(
        lambda batches: _write_shard(batches, definition, folder, end_id),
        "shard int, uri string, n_ids long"), "token-manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return manifest.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (r for batch in batches for r in batch.to_pylist()):
        reader = PackedReader(row["uri"])
        starts = np.append(0, reader.ends[:-1])
        first = 0
        while first < len(starts):
            last = max(first + 1, int(np.searchsorted(reader.ends, starts[first] + BATCH_IDS, "right")))
            ids, base = reader.ids(int(starts[first]), int(reader.ends[last - 1])), starts[first]
            own = [ids[a - base:b - base] for a, b in zip(starts[first:last], reader.ends[first:last])]
            yield pa.RecordBatch.from_arrays([
                pa.array(reader.doc_ids[first:last], pa.int64()), pa.array(starts[first:last] + row["start"], pa.int64()),
                pa.array([len(x) for x in own], pa.int64()), pa.array([zlib.crc32(x.tobytes()) for x in own], pa.int64()),
            ], ["doc_id", "start", "n_tokens", "ids_crc32"])
            first = last


def token_file_index(manifest: DataFrame) -> DataFrame:
    """What the files of ``manifest`` hold, read back from them.

    Returns one row per document: doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32, the checksum of its ids as little-endian 32-bit numbers.
    """
    files = max(1, manifest.count())
    return manifest.select("shard", "uri", "start").repartitionByRange(files, "shard").mapInArrow(
        _read_shards, "doc_id long, start long, n_tokens long, ids_crc32 long")
