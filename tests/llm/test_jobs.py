"""Corpus jobs on stored tables, each against a plain computation over the same rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from encore.llm import jobs


@pytest.fixture(scope="module")
def stored_docs(spark, small_root):
    rows = spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    return {r["doc_id"]: r["text"] or "" for r in rows}


def _simhash(text: str) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    grams = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_documents(spark, small_root, stored_docs):
    ids = list(stored_docs)
    prints = np.array([_simhash(t) for t in stored_docs.values()], np.uint64)
    group = np.array(ids)
    linked = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    while True:
        smallest = np.where(linked, group[None, :], max(ids)).min(axis=1)
        if (smallest == group).all():
            break
        group = smallest
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in jobs.near_duplicate_documents(spark, small_root).collect()}
    assert found == {i: (f"{p:016x}", g) for i, p, g in zip(ids, prints.tolist(), group.tolist())}


def test_packed_token_files(spark, small_root, stored_docs):
    tokenizer, start, expected = Tokenizer.from_file(jobs.tokenizer_path("byte_bpe_50k.json")), 0, {}
    for doc, text in stored_docs.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [jobs.END_OF_TEXT]
        expected[doc] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    rows = jobs.packed_token_files(spark, small_root).collect()
    assert {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in rows} == expected


def test_piece_round_trip(spark, small_root, stored_docs):
    model = SentencePieceProcessor(model_file=jobs.tokenizer_path("piece_bpe_32k.model"))
    expected = {}
    for doc, text in stored_docs.items():
        ids = model.encode(text)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), model.decode(ids))]
        expected[doc] = (len(ids), *digests)
    rows = jobs.piece_round_trip(spark, small_root).collect()
    assert {r["doc_id"]: (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for r in rows} == expected


def test_archived_pages(spark, small_root):
    pages = spark.read.parquet(f"{small_root}/pages.parquet").select("page_id", "html").collect()
    payloads = {r["page_id"]: (r["html"] or "").encode() for r in pages}
    newest = {body: page for page, body in sorted(payloads.items())}
    expected = {}
    for page, body in payloads.items():
        first = newest[body] if len(body) >= 1000 else page
        expected[page] = (len(body), hashlib.sha1(body).hexdigest(), "response" if first == page else "revisit",
                          None if first == page else first)
    rows = jobs.archived_pages(spark, small_root).collect()
    assert {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in rows} == expected


def test_nearest_vectors(spark, small_root):
    rows = spark.read.parquet(f"{small_root}/embeddings.parquet").select("vec_id", "embedding").orderBy("vec_id").collect()
    ids, vectors = np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], np.float64)
    found, hits, wanted = {}, 0, 0
    for r in jobs.nearest_vectors(spark, small_root).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    assert set(found) == set(ids[ids % jobs.QUERY_EVERY == 0].tolist())
    for query, near in found.items():
        at = np.searchsorted(ids, query)
        scores = vectors @ vectors[at]
        scores[at] = -np.inf
        best = set(ids[np.argsort(-scores)[:jobs.NEIGHBOURS]].tolist())
        hits, wanted = hits + len(best & near), wanted + len(best)
    assert hits >= 0.9 * wanted


def _buckets(text: str) -> tuple[int, Counter]:
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
    runs = (b" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return len(words), Counter(zlib.crc32(x) % 10000 for x in runs)


def test_drawn_documents(spark, small_root, stored_docs):
    counted = {doc: _buckets(text) for doc, text in stored_docs.items()}
    source, target = Counter(), Counter()
    for _, features in counted.values():
        source.update(features)
    for r in spark.read.parquet(f"{small_root}/benchmark.parquet").select("text").collect():
        target.update(_buckets(r["text"] or "")[1])
    n_source, n_target = source.total() + 10000, target.total() + 10000
    gain = [math.floor(1000 * math.log((target[b] + 1) * n_source / ((source[b] + 1) * n_target))) for b in range(10000)]
    scored = {}
    for doc, (_, features) in counted.items():
        weight = sum(gain[b] * n for b, n in features.items())
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        scored[doc] = (features.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((-scored[doc][2], doc) for doc, (n_words, _) in counted.items() if n_words >= 20)
    ranks = {doc: i + 1 for i, (_, doc) in enumerate(able[:5 * len(able) // 100])}
    rows = jobs.drawn_documents(spark, small_root).collect()
    assert ranks and {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in rows} == {
        doc: (*values, ranks.get(doc)) for doc, values in scored.items()}
