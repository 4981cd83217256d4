"""Clean texts line by line, then judge what is left of them.

Web text mixes prose with menus, notices and decoration.  Rules therefore look at single lines first: a
line of prose ends like a sentence, is no list of links and is no notice known from page margins.
Lines that fail are removed.  A document that loses too much of its text that way was no prose, and is
rejected; so are documents that are very short or repeat themselves.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
# What may stand last in a sentence; quotes and brackets may follow it.
_SENTENCE_END = re.compile(r"[.!?:;…。！？؟।][\"'’”»)\]]*$")
# Marks that stand between the links of a menu.
_SEPARATORS = frozenset("| / > < » › « ‹ · • - – —".split())
# Marks that prose uses now and then, and decoration or shouting all the time.
_LOUD = re.compile(r"[#*$%&<>|=_~^!]")
_NOTICE = re.compile(
    r"all rights reserved|cookies?\b.*\b(?:accept|policy|settings)|(?:accept|uses?) cookies|(?:enable|requires?) javascript|"
    r"lorem ipsum|privacy policy|terms (?:of|and) (?:use|service|conditions)|(?:licen[cs]ed|released) under the|"
    r"(?:sign|log) (?:in|up) to|subscribe to our|click here to|share (?:this|on) (?:page|facebook|twitter)", re.I)


@dataclass(frozen=True)
class Rules:
    """Limits of the rules; shares are of words."""

    min_words: int = 50
    max_repeated: float = 0.5
    max_separators: float = 0.2
    max_loud: float = 0.5
    notice_words: int = 40
    max_lost: float = 0.5


def line_keeps(line: str, words: int, rules: Rules) -> bool:
    """Whether a line of ``words`` words passes the punctuation, navigation and boilerplate rules."""
    if not _SENTENCE_END.search(line.rstrip()):
        return False
    if len(_LOUD.findall(line)) > rules.max_loud * words:
        return False
    if sum(word in _SEPARATORS for word in line.split()) > rules.max_separators * words:
        return False
    return words > rules.notice_words or not _NOTICE.search(line)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three which occurs more than once."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    counts = Counter(runs)
    total = end = 0
    for start, run in enumerate(runs):
        if counts[run] > 1:
            total += start + 3 - max(start, end)
            end = start + 3
    return total


def judge_text(text: str | None, rules: Rules = Rules()) -> tuple[str, int, int, int, int, int, int, bool, bool]:
    """Cleaned text, its words, and the figures and verdicts that :func:`clean_documents` lists."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # of bytes, only ASCII white space divides words
    lines, sizes = [], []
    for line in text.split("\n"):
        if size := len(line.encode("utf-8", "surrogatepass").split()):
            lines.append(line)
            sizes.append(size)
    kept = [(line, size) for line, size in zip(lines, sizes) if line_keeps(line, size, rules)]
    left, repeated = sum(size for _, size in kept), repeated_words(words)
    failed = len(words) < rules.min_words or repeated > rules.max_repeated * len(words)
    return ("\n".join(line for line, _ in kept), left, len(words), len(text) - sum(map(text.count, WHITE)),
            sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated, failed,
            not failed and len(words) - left <= rules.max_lost * len(words))


_FIGURES = {"text": pa.string(), "n_words_left": pa.int64(), "n_words": pa.int64(), "word_chars": pa.int64(),
            "n_symbols": pa.int64(), "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(),
            "base_failed": pa.bool_(), "kept": pa.bool_()}


def _judge(batches: Iterator[pa.RecordBatch], rules: Rules) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [judge_text(text.as_py(), rules) for text in batch.column("text")]
        columns = zip(*found) if found else [[]] * len(_FIGURES)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, kind) for c, kind in zip(columns, _FIGURES.values()))],
            ["doc_id", *_FIGURES])


def clean_documents(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Every document's lines of prose, and whether it is worth keeping.

    Takes ``docs`` (doc_id, text); other columns are ignored.  Returns one row per input row:

    - doc_id, text (the lines that passed) and n_words_left in them;
    - of the whole text: n_words, word_chars, n_symbols, n_dup_lines (lines equal to an earlier one) and
      n_repeat_words (words in runs of three that occur again);
    - base_failed: too few words, or too many repeated; and kept: neither that nor too much text lost.

    A null or empty text has no words and fails.
    """
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        lambda batches: _judge(batches, rules),
        "doc_id long, text string, n_words_left long, n_words long, word_chars long, n_symbols long, "
        "n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean")
