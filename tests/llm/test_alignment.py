"""Token alignment against a plain version of its definition."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hotelpulse.llm import alignment, common

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def _expected(texts: list[str | None]) -> list[tuple]:
    a = Tokenizer.from_file(os.path.join(FOLDER, alignment.FILE_A))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, alignment.FILE_B))
    token = {i: t for t, i in alignment.read_byte_level(os.path.join(FOLDER, alignment.FILE_A)).items()}

    def piece(i: int) -> bytes:
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("\u2581", " ").encode()

    def ends(ids, of):
        out = [0]
        for i in ids:
            out.append(out[-1] + len(of(i)))
        return out[1:]

    rows, held = [], defaultdict(set)
    for n, text in enumerate(texts):
        whole = (" " + (text or "")).encode()
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if b"".join(map(token.get, ids[0])) != whole or b"".join(map(piece, ids[1])) != whole:
            ids = [], []
        both = set(ends(ids[0], token.get)) & set(ends(ids[1], piece))
        groups = [[[], []] for _ in both]
        for side, of in enumerate((token.get, piece)):
            at = 0
            for i, end in zip(ids[side], ends(ids[side], of)):
                groups[at][side].append(i)
                at += end in both
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        for pair in links:
            held[pair].add(n)
        line = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows.append((len(ids[0]), len(ids[1]), len(groups), links, sha256(line.encode()).hexdigest() if groups else ""))
    most = defaultdict(int)
    for (x, _), docs in held.items():
        most[x] = max(most[x], len(docs))
    return [
        (n_a, n_b, n, sum(links.values()), sum(k for p, k in links.items() if len(held[p]) == most[p[0]]), sum(k * len(held[p]) for p, k in links.items()), digest)
        for n_a, n_b, n, links, digest in rows
    ]


def test_alignment_matches_its_definition(spark, sf0001):
    texts = [r.text for r in common.documents(spark, sf0001).orderBy("doc_id").limit(70).collect()]
    texts += [None, "", " ", "\n\n", "<|endoftext|> <s> </s>", "a \u2581 b", "\u65e5\u672c\u8a9e\u306e\u30c6\u30ad\u30b9\u30c8", "\U0001f600\U0001f468\u200d\U0001f469", "x" * 30_000, "word " * 5000, texts[0], texts[0]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("radix", F.lit(None).cast("int"))
    want = _expected(texts)
    got = sorted(map(tuple, alignment.token_alignment(df, FOLDER).collect()))
    assert [r[1:] for r in got] == want
    # The same in many small chunks, several rounds of merges, and groups counted by their ids.
    ranks = alignment.read_byte_level(os.path.join(FOLDER, alignment.FILE_A))
    with open(os.path.join(FOLDER, alignment.FILE_B), "rb") as file:
        got = alignment.align(df.withColumnRenamed("doc_id", "id"), ranks, file.read(), alignment.Limits(docs=7, links=50_000, fan_in=3, group=2))
    assert [r[1:] for r in sorted(map(tuple, got.collect()))] == want


def test_empty_table_and_texts(spark):
    df = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert [tuple(r)[1:] for r in alignment.token_alignment(df, FOLDER).collect()] == [(0, 0, 0, 0, 0, 0, "")] * 2
    assert alignment.token_alignment(df.limit(0), FOLDER).count() == 0


def test_merge_adds_up_runs():
    draw = np.random.default_rng(2)
    runs = [np.stack(np.unique(draw.integers(0, 500_000, n), return_counts=True)) for n in (0, 1, 40_000, 90_000)]
    keys, counts = alignment.merged(runs)
    total = Counter()
    for run in runs:
        total.update(dict(run.T.tolist()))
    assert dict(zip(keys.tolist(), counts.tolist())) == total and (np.diff(keys) > 0).all()
