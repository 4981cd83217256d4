"""Web archives of fetched pages, with an index merged from sorted runs.

Each task writes one compressed WARC file and lists its captures sorted by address key and time.  These
runs are then merged: a range of the keys at a time, the pieces of all runs that fall in it go through a
loser tree, which needs one comparison per level to find the next capture.  The result lists the capture
history of every address in order and says where each record lies.

A page whose payload equals another's is stored once; the other records only refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import sys
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import broadcast_if_small, stage_table
from encore.session import new_run_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Shorter payloads are stored again rather than referred to.
MIN_SHARED_BYTES = 1000
_GZIP = 31  # zlib's number for a gzip member with its own header
_LEVEL = 4
_LAST_SECOND = 253_402_300_799  # of the year 9999, the last that a record's date can hold
_MERGED_ROWS = 10_000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = ("run int, url_key string, captured long, page_id long, file string, offset long, length long")
_URL = re.compile(r"^[^:/?#]*://([^/?#]*)(.*)$", re.S)


def url_key(url: str | None) -> str:
    """Sort key of an address: host labels from the last to the first, then the rest, in lower case."""
    match = _URL.match(url or "")
    if not match:
        return (url or "").lower()
    return f"{','.join(reversed(match[1].lower().split('.')))}){match[2].lower() or '/'}"


def _record(page_id: int | None, url: str | None, payload: bytes, captured: int, refers_to: int | None) -> bytes:
    """One record, uncompressed.  A record that refers to another holds the HTTP header alone."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if refers_to is None else http
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    date = datetime.fromtimestamp(min(max(captured, 0), _LAST_SECOND), timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:x-page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(url or '', safe=_PRINTABLE)}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:x-page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


_PRINTABLE = "".join(map(chr, range(33, 127)))


def _write_file(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    run, out, at, captures = TaskContext.get().partitionId(), None, 0, []
    # Every attempt has a file of its own; the index names that of the attempt that counts.
    uri = f"{folder}/{run:06d}-{uuid.uuid4().hex}.warc.gz"
    for batch in batches:
        for page_id, url, html, captured, refers_to in zip(*(batch.column(i).to_pylist() for i in range(5))):
            if out is None:
                fs, path = pafs.FileSystem.from_uri(uri)
                fs.create_dir(path.rpartition("/")[0], recursive=True)
                out = fs.open_output_stream(path, compression=None)  # records are compressed one by one
            packer = zlib.compressobj(_LEVEL, zlib.DEFLATED, _GZIP)
            member = packer.compress(_record(page_id, url, (html or "").encode(), captured, refers_to)) + packer.flush()
            out.write(member)
            captures.append((url_key(url), captured, page_id, at, len(member)))
            at += len(member)
    if out is not None:
        out.close()
    captures.sort(key=_order)
    for i in range(0, len(captures), _MERGED_ROWS):
        keys, times, ids, offsets, lengths = zip(*captures[i:i + _MERGED_ROWS])
        n = len(keys)
        yield pa.RecordBatch.from_arrays(
            [pa.array([run] * n, pa.int32()), pa.array(keys), pa.array(times, pa.int64()), pa.array(ids, pa.int64()),
             pa.array([uri] * n), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
            ["run", "url_key", "captured", "page_id", "file", "offset", "length"])


def _order(capture: tuple) -> tuple:
    """Captures are ordered by address key, time and page; a page without an id comes first."""
    key, captured, page_id = capture[:3]
    return key, captured, page_id is not None, page_id or 0


def write_archives(pages: DataFrame, captured: Column | None = None, min_shared: int = MIN_SHARED_BYTES) -> DataFrame:
    """Write every page as a record of a WARC file.

    Takes ``pages`` (page_id, url, html); other columns are ignored.  ``captured`` gives the capture time
    in seconds since 1970, by default the page_id; a record's date holds the years 1970 to 9999.  Of records with equal payloads of at least
    ``min_shared`` bytes the one with the largest page_id is a response and the others revisit it.  A null
    html is an empty payload.  Returns the captures of every file as a sorted run.
    """
    folder = new_run_dir(pages.sparkSession, "archives") + "/data"
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "html", F.coalesce(
        captured if captured is not None else F.col("page_id"), F.lit(0)).cast("long").alias("captured"),
        F.when(F.octet_length(payload) >= min_shared, F.sha1(payload)).alias("digest"))
    holders = stage_table(rows.where("digest is not null").groupBy(F.col("digest").alias("_digest"))
                          .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1"), "shared-payloads")
    joined = rows.join(broadcast_if_small(holders, 80), F.col("digest") == F.col("_digest"), "left").select(
        "page_id", "url", "html", "captured",
        F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to"))
    return stage_table(joined.mapInArrow(lambda b: _write_file(b, folder), _INDEX), "archive-runs")


class LoserTree:
    """Merges sorted iterators.  Inner nodes remember who lost there, the top who won."""

    def __init__(self, runs: list[Iterator[Any]], order: Any):
        self.runs, self.order, n = runs, order, len(runs)
        self.heads = [self._next(i) for i in range(n)]
        self.losers = [-1] * n
        winners = [-1] * n + list(range(n))
        for node in range(n - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self._before(a, b) else (b, a)
        self.winner = winners[1] if n > 1 else 0

    def _next(self, run: int) -> tuple | None:
        item = next(self.runs[run], None)
        return None if item is None else (self.order(item), item)

    def _before(self, a: int, b: int) -> bool:
        """Whether run ``a`` is to deliver before run ``b``; runs that have ended come last."""
        x, y = self.heads[a], self.heads[b]
        return y is None or x is not None and (x[0], a) < (y[0], b)

    def __iter__(self) -> Iterator[Any]:
        while self.runs and (head := self.heads[self.winner]) is not None:
            yield head[1]
            run = self.winner
            self.heads[run] = self._next(run)
            node = (run + len(self.runs)) // 2
            while node:
                if self._before(self.losers[node], run):
                    self.losers[node], run = run, self.losers[node]
                node //= 2
            self.winner = run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
    if table is None:
        return
    runs = table.column("run").to_numpy()
    starts = [0, *(i + 1 for i in (runs[1:] != runs[:-1]).nonzero()[0].tolist()), len(runs)]

    def captures(start: int, end: int) -> Iterator[tuple]:
        for i in range(start, end, _MERGED_ROWS):
            part = table.slice(i, min(_MERGED_ROWS, end - i))
            columns = [part.column(c).to_pylist() for c in ("url_key", "captured", "page_id")]
            yield from zip(*columns, range(i, i + part.num_rows))

    places: list[int] = []
    for capture in LoserTree([captures(a, b) for a, b in zip(starts, starts[1:])], _order):
        places.append(capture[3])
        if len(places) == _MERGED_ROWS:
            yield from table.take(places).combine_chunks().to_batches()
            places = []
    if places:
        yield from table.take(places).combine_chunks().to_batches()


def merge_index(runs: DataFrame) -> DataFrame:
    """Merge sorted runs into one index, ordered by address key, time and page across its partitions.

    A partition holds a range of the index, so an address with very many captures is spread over several.
    """
    n = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = ["url_key", "captured", "page_id"]
    return runs.repartitionByRange(n, *key).sortWithinPartitions("run", *key).mapInArrow(_merge, _INDEX)


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uri, file = None, None
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if row["file"] != uri:
                uri = row["file"]
                fs, path = pafs.FileSystem.from_uri(uri)
                file = fs.open_input_file(path)
            head, _, block = zlib.decompress(file.read_at(row["length"], row["offset"]), _GZIP).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
            size = int(re.search(rb"Content-Length: (\d+)", http)[1])
            digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
            response = fields["WARC-Type"] == "response"
            if response and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
                raise ValueError(f"damaged record at {row['offset']} of {uri}")
            number = lambda name: int(x) if (x := fields.get(name, "").strip("<>").rpartition(":")[2]) else None
            found.append((number("WARC-Record-ID"), fields["WARC-Target-URI"], size, digest.hex(), fields["WARC-Type"],
                          number("WARC-Refers-To"), payload.decode() if response else None))
        if found:
            names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)


def read_archives(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` lists.

    Returns page_id, url, payload_bytes and payload_digest (SHA-1 in hex) of the full payload,
    record_type, refers_to (the page whose record has the payload of a revisit) and html, null for a
    revisit.  A response whose payload doesn't match its digest is an error.
    """
    files = max(1, index.select("file").distinct().count())  # the index is small beside what it points to
    return index.repartition(files, "file").sortWithinPartitions("file", "offset").mapInArrow(
        _read_records, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                       "refers_to long, html string")
