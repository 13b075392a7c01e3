"""Repeated passages against a plain search for every window."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from hotelpulse.llm import common, passages


def _expected(texts: list[str | None]) -> list[tuple]:
    whole = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 200] for t in whole for i in range(len(t) - 199))
    out = []
    for text in whole:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        rest = np.frombuffer(text, np.uint8)[~gone].tobytes()
        out.append((len(text), int(gone.sum()), runs, sha256(rest).hexdigest()))
    return out


def _texts() -> list[str | None]:
    draw = np.random.default_rng(4)

    def prose(n: int) -> str:
        return "".join(draw.choice(list("abcdefgh \u00e9\n"), n))

    shared = prose(900)
    made = [prose(int(n)) for n in draw.integers(0, 900, 60)]
    # Parts of one passage, of all lengths around the least, in different surroundings.
    made += [prose(50) + shared[a : a + n] + prose(40) for a, n in zip(draw.integers(0, 600, 80), draw.integers(150, 320, 80))]
    made += ["a" * 199, "a" * 200, "a" * 201, "ab" * 400, "xyz" * 67, shared, shared, shared[:450] + "-" + shared[451:], None, "", " "]
    return made


@pytest.mark.parametrize("most", [2000, 2])
def test_every_repeated_window_goes(spark, monkeypatch, most):
    monkeypatch.setattr(passages, "MOST_STRETCHES", most)  # with 2, most windows are compared as rows
    texts = _texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    got = sorted(map(tuple, passages.document_passages(df).collect()))
    assert [r[1:] for r in got] == _expected(texts)


def test_documents_with_copies_and_repeated_rows(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in common.documents(spark, sf0001).orderBy("doc_id").collect()]
    rows += rows[:3] + [(None, rows[5][1]), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = sorted(map(tuple, passages.document_passages(df).collect()), key=str)
    assert got == sorted([(i, *r) for (i, _), r in zip(rows, _expected([t for _, t in rows]))], key=str)
    assert passages.document_passages(df.limit(0)).count() == 0


def test_suffixes_depend_on_the_text_alone():
    draw = np.random.default_rng(6)
    part = draw.integers(0, 4, 5000).astype(np.uint8)
    moved = np.concatenate([draw.integers(0, 4, 777).astype(np.uint8), part])
    here = passages.suffixes(part, np.array([0, 5000]))
    there = passages.suffixes(moved, np.array([0, 777, 5777]))
    assert set(here[3]) == set(there[3][there[0] == 1]) and here[2].sum() == 5000 - 199
