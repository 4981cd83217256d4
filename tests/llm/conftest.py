"""Made-up documents the corpus operator tests share."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in "ka lo mi ne pu ra si to vu ze".split() for b in "ban dir fel gom hun jas kep lir".split()]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Invented texts with copies, near copies, odd characters, white space, nulls and empties."""
    rng = random.Random(5)
    found = [sentence(rng, rng.randint(20, 120)) for _ in range(40)]
    found += [found[0], found[1] + " " + WORDS[3], found[2].upper(), found[3].replace(" ", "\n", 3)]
    found += [None, "", "   ", "\t\n", "a", "one two", "É🙂漢字 Ünï\x00code", "x" * 5000, "ab " * 4000, " lead  double  tail "]
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with a null id, extra columns named like the operators' own, and a repeated row."""
    rows = [(i, t, "site.example", i, "x") for i, t in enumerate(texts)] + [(None, texts[5], None, 1, "y")]
    rows.append(rows[7])
    return spark.createDataFrame(rows, "doc_id long, text string, source string, pos int, word string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
