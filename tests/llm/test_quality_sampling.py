"""Line-first quality and importance resampling against plain Python, on small made-up texts."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from encore.llm import importance
from encore.llm.line_quality import clean_documents, judge_text, repeated_words

PROSE = "The river rose in the night and took the old bridge with it."
MENU = "Home | News | Sport | Weather | Travel | Contact."
DOCS = "doc_id long, text string, n_words string"


def test_lines_that_are_no_prose_go():
    notice = "This site uses cookies. Accept all cookies."
    loud = "BUY!!! NOW!!! CHEAP!!!"
    heading = "Weather and travel"
    text = "\n".join([heading, MENU, PROSE, notice, loud, "", 'She said: "It is gone."'])
    cleaned, left, *_ = judge_text(text)
    assert cleaned == PROSE + '\nShe said: "It is gone."' and left == 18
    # A long paragraph may speak of cookies.
    essay = " ".join([PROSE] * 4) + " It is about the privacy policy of a bank."
    assert judge_text(essay)[0] == essay


def test_documents_that_lose_too_much_go(spark):
    prose = "\n".join(" ".join(f"word{i}x{k}" for k in range(9)) + "." for i in range(8))
    menu = "\n".join(f"Page{i} | Item{i} | Part{i} | Link{i} | Shop{i} | List{i}." for i in range(9))
    rows = [(1, prose, None), (2, menu, None), (3, None, None), (4, "", None), (5, PROSE, None), (None, prose, "x"),
            (1, prose, None), (6, "\n".join([PROSE] * 12), None)]
    found = clean_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert Counter((r.doc_id, r.base_failed, r.kept) for r in found) == Counter([
        (1, False, True), (1, False, True), (None, False, True), (2, False, False), (3, True, False), (4, True, False),
        (5, True, False), (6, True, False)])
    assert {r.doc_id: r.n_dup_lines for r in found}[6] == 11
    assert clean_documents(spark.createDataFrame([], DOCS)).count() == 0


def brute_repeated(words):
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)})


@pytest.mark.parametrize("text", ["a b c a b c", "a a a a", "a b a b a b x", "a b", "", "a b c d a b c x b c d"])
def test_repeated_words(text):
    assert repeated_words(text.encode().split()) == brute_repeated(text.split())


def test_only_ascii_white_space_divides_words():
    figures = judge_text("a b c\x0bd\x1ce #$")
    assert figures[2:5] == (4, 9, 2)


def plain_counts(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(run.encode()) % 10_000 for run in runs)


def test_resampling_equals_plain_python(spark):
    texts = [f"Ärger im {i} Haus, so-und so {'Tor ' * (i % 5)}" + "wort " * (i % 41) for i in range(120)]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(500, None, "x"), (501, "", "x"), (502, " , ", "x")]
    target = ["Tor tor TOR", None, "Haus so und so"]
    got = importance.resample(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(t,) for t in target], "text string"),
                              percent=20).collect()
    found, source, wanted = {i: plain_counts(text) for i, text, _ in rows}, Counter(), Counter()
    for _, counts in found.values():
        source.update(counts)
    for text in target:
        wanted.update(plain_counts(text)[1])
    all_source, all_wanted = source.total() + 10_000, wanted.total() + 10_000
    scores = {}
    for i, (_, counts) in found.items():
        weight = sum(n * math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_wanted)))
                     for b, n in counts.items())
        drawn = (int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        scores[i] = weight, weight + math.floor(-1000 * math.log(-math.log(drawn)))
    enough = sorted((-scores[i][1], i) for i, (n, _) in found.items() if n >= 20)
    ranks = {i: k for k, (_, i) in enumerate(enough[:len(enough) * 20 // 100], 1)}
    assert len(ranks) > 5
    assert {tuple(r) for r in got} == {(i, n, counts.total(), *scores[i], ranks.get(i)) for i, (n, counts) in found.items()}


def test_resampling_without_ids_or_rows(spark):
    words = " ".join(["word"] * 30)
    docs = spark.createDataFrame([(None, words, None), (None, words, None), (2, words, None), (2, words, None)], DOCS)
    empty = spark.createDataFrame([], "text string")
    drawn = importance.resample(docs, empty, percent=50).collect()
    assert sorted(r["rank"] for r in drawn if r["rank"]) == [1, 2] and len(drawn) == 4
    assert importance.resample(docs.limit(0), empty).count() == 0
