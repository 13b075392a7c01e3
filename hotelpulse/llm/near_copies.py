"""Near copies: documents whose sets of five-word runs have a Jaccard similarity of 0.8 or more.

Candidates come from a MinHash LSH forest. Each text has a signature; each tree of the forest
groups all texts by a prefix of its own stretch of the signature, as a prefix trie would. The
prefix starts at full depth and is shortened until the forest finds similar pairs with the target
recall. Texts of a group whose whole signatures agree well enough are candidates. Candidates that
hang together are then compared exactly, each with each, on their sets of word runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse import workspace
from hotelpulse.llm import common
from hotelpulse.llm.components import components

WORDS = 5
SIMILARITY = 0.8

TREES, DEPTH = 16, 6
RECALL = 0.995
#: Candidates whose signatures agree on less than this share of places are no near copies: for a
#: pair of similarity 0.8 that is five standard deviations away.
LEAST_AGREEMENT = 0.6

#: A comparing task takes so many texts and words at most; larger groups are cut into blocks, and
#: every two blocks meet in a task.
BLOCK_TEXTS, BLOCK_WORDS = 500, 1_500_000
#: Signatures are short, so their blocks hold more texts.
BLOCK_SIGNATURES = 4000

_draw = np.random.default_rng(20)
_FACTORS = _draw.integers(1, 2**63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def prefix_length(trees: int = TREES, depth: int = DEPTH, similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest prefix with which the forest finds a pair of that similarity so surely."""
    length = depth
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def word_runs(texts: list[str]) -> list[np.ndarray]:
    """For each text the sorted set of hashes of its runs of five words, letter case ignored. A
    text of fewer words is one run; texts without words are all alike."""
    words, sizes = [], []
    for text in texts:
        own = text.lower().split()
        own += [""] * (WORDS - len(own))
        words += own
        sizes.append(len(own))
    h = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    runs = h[: len(h) - WORDS + 1].copy()
    for i in range(1, WORDS):
        runs = (runs ^ (runs >> np.uint64(29))) * _MIX + h[i : len(h) - WORDS + 1 + i]
    runs = (runs ^ (runs >> np.uint64(32))) * _MIX
    ends = np.cumsum(sizes)
    return [np.unique(runs[e - n : e - WORDS + 1]) for e, n in zip(ends.tolist(), sizes)]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A MinHash signature for each set: the smallest value of each of many hash functions."""
    every = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat((every * f) >> np.uint64(33), starts) for f in _FACTORS], axis=1).astype(np.int32)


def _signed(docs: DataFrame) -> DataFrame:
    """(id, runs: digest of the set of word runs, words, signature) of rows (id, text)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.parts(batches):
            sets = word_runs(common.texts(batch, "text"))
            own = signatures(sets)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array(map(len, sets), pa.int64()),
                    pa.ListArray.from_arrays(np.arange(0, own.size + 1, own.shape[1], dtype=np.int32), own.reshape(-1)),
                ],
                names=["id", "runs", "words", "signature"],
            )

    return docs.select("id", "text").mapInArrow(run, "id long, runs binary, words long, signature array<int>")


def agreeing(signed: np.ndarray, blocks: np.ndarray) -> list[tuple[int, int]]:
    """Links between rows of signatures that agree well enough, as few as tie together all that
    hang together. With two blocks, only pairs across them count."""
    across = len(np.unique(blocks)) > 1
    reach, links = np.arange(len(signed)), []
    for i in range(len(signed) - 1):
        others = np.flatnonzero(reach[i + 1 :] != reach[i]) + i + 1
        if across:
            others = others[blocks[others] != blocks[i]]
        found = others[(signed[others] == signed[i]).sum(axis=1) >= LEAST_AGREEMENT * signed.shape[1]]
        if len(found):
            joined, first = np.unique(reach[found], return_index=True)
            links += [(i, int(j)) for j in found[first]]
            reach[np.isin(reach, joined)] = reach[i]
    return links


def _agreeing_pairs(texts: DataFrame, shared: int) -> DataFrame:
    """Pairs (a, b) that share a prefix of that length in a tree and whose signatures agree."""
    prefixes = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.xxhash64(t, F.slice("signature", t * DEPTH + 1, shared)))
    rows = workspace.stored(texts.select("id", F.explode(prefixes).alias("prefix")), "near_copies")
    sizes = rows.groupBy("prefix").agg(F.count("*").alias("size")).filter("size > 1").select("prefix", F.ceil(F.col("size") / BLOCK_SIGNATURES).cast("int").alias("n"))
    block = F.pmod(F.xxhash64("id"), "n").cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.struct(F.least(i, "block").alias("i"), F.greatest(i, "block").alias("j")))
    meetings = rows.join(sizes, "prefix").withColumn("block", block).select("id", "prefix", "block", F.explode(others).alias("pair"))
    meetings = meetings.join(texts.select("id", "signature"), "id").select(F.xxhash64("prefix", "pair.i", "pair.j").alias("meeting"), "block", "id", "signature")
    meetings = meetings.repartition("meeting").sortWithinPartitions("meeting")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last meeting may go on in the next batch
        for batch in chain(batches, [None]):
            if batch is not None and batch.num_rows:
                numbers = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1).astype(np.int64)
                signed = batch.column(3).flatten().to_numpy().reshape(len(numbers), -1)
                held = (numbers, signed) if held is None else (np.concatenate([held[0], numbers]), np.concatenate([held[1], signed]))
            if held is None:
                continue
            numbers, signed = held
            bounds = [0, *(np.flatnonzero(np.diff(numbers[:, 0])) + 1).tolist()]
            if batch is None:
                bounds.append(len(numbers))
            links = [(a + i, a + j) for a, b in zip(bounds, bounds[1:]) for i, j in agreeing(signed[a:b], numbers[a:b, 1])]
            held = numbers[bounds[-1] :], signed[bounds[-1] :]
            ends = numbers[np.array(links, np.int64).reshape(-1, 2), 2]
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return meetings.mapInArrow(run, "a long, b long").distinct()


def _candidates(texts: DataFrame) -> DataFrame:
    """(node, component): texts that hang together by candidate pairs."""
    return components(_agreeing_pairs(texts, prefix_length()))


def compare(ids: np.ndarray, blocks: np.ndarray, texts: list[str], similarity: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Compare texts of one or two blocks exactly: for each the number of similar ones and the
    smallest id that such links lead to. With two blocks, only pairs across them count."""
    sets = word_runs(texts)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    known, places = np.unique(np.concatenate(sets), return_inverse=True)
    across = len(np.unique(blocks)) > 1
    links, reach = np.zeros(len(ids), np.int64), ids.copy()
    marks = np.zeros(len(known), np.int32)
    for i in range(len(ids)):
        own = places[starts[i] : starts[i] + sizes[i]]
        marks[own] = 1
        both = np.add.reduceat(marks[places[starts[i] :]], starts[i:] - starts[i])  # with itself and later ones
        marks[own] = 0
        alike = both >= similarity * (sizes[i] + sizes[i:] - both) - 1e-9
        alike[0] = False
        if across:
            alike &= blocks[i:] != blocks[i]
        found = np.flatnonzero(alike) + i
        if len(found):
            links[i] += len(found)
            links[found] += 1
            joined = np.unique(reach[np.append(found, i)])
            reach[np.isin(reach, joined)] = joined[0]
    return links, reach


def _verified(docs: DataFrame, texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """(id, links, reach) for candidates, from exact comparison within each group of them."""
    members = candidates.join(texts.select(F.col("id").alias("node"), "words"), "node")
    sizes = members.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("words") / BLOCK_WORDS)).cast("int").alias("n"))
    block = F.pmod(F.xxhash64("node"), "n").cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.struct(F.least(i, "block").alias("i"), F.greatest(i, "block").alias("j")))
    meetings = members.join(sizes, "component").withColumn("block", block).select(F.col("node").alias("id"), "component", "block", F.explode(others).alias("pair"))
    rows = docs.join(meetings, "id").select("component", "pair.i", "pair.j", "id", "block", "text")

    def run(group: pa.Table) -> pa.Table:
        frame = group.select(["id", "block", "text"]).to_pandas().drop_duplicates("id").sort_values("id")
        ids = frame["id"].to_numpy()
        links, reach = compare(ids, frame["block"].to_numpy(), [t or "" for t in frame["text"]])
        return pa.table({"id": ids, "links": links, "reach": reach})

    return rows.groupBy("component", "i", "j").applyInArrow(run, "id long, links long, reach long")


def near_copies(docs: DataFrame) -> DataFrame:
    """(id, copy_of, class_id, links) for each row (id, text).

    ``copy_of`` is the smallest id whose text has the same word runs; such copies count as one
    text. ``links`` is the number of other texts that are similar, and ``class_id`` the smallest
    id that links lead to. A document like no other is its own class. Null and empty texts are
    copies of each other. Repeated rows give repeated results; an id shared by different texts
    stands for all of them, in one class.
    """
    signed = workspace.stored(_signed(docs), "near_copies")
    texts = workspace.stored(signed.groupBy("runs").agg(F.min("id").alias("id"), F.min_by("words", "id").alias("words"), F.min_by("signature", "id").alias("signature")), "near_copies")
    found = workspace.stored(_verified(docs, texts, _candidates(texts)), "near_copies")
    classes = components(found.select(F.col("id").alias("a"), F.col("reach").alias("b")))
    links = found.groupBy(F.col("id").alias("copy_of")).agg(F.sum("links").alias("links"))
    return (
        signed.select("id", "runs")
        .join(texts.select("runs", F.col("id").alias("copy_of")), "runs")
        .join(links, "copy_of", "left")
        .join(classes.withColumnRenamed("node", "copy_of"), "copy_of", "left")
        .select("id", "copy_of", F.coalesce("component", "copy_of").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    )


def document_near_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, copy_of, class_id, links) of each document; one without an id is known by a hash of its text."""
    return near_copies(docs.select(common.known_as().alias("id"), "text")).withColumnRenamed("id", "doc_id")


def document_near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_near_copies(common.documents(spark, data_dir))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class, the one of the smallest doc_id, with all its columns. Rows are told
    apart by id and text, so different texts that share an id all stay, and of repeated rows one does."""
    rows = common.packed(docs, id=F.xxhash64("doc_id", "text"), known=common.known_as(), text=docs["text"])
    classes = near_copies(rows).select("id", "class_id").join(rows.select("id", "known"), "id")
    first = classes.groupBy("class_id").agg(F.min(F.struct("known", "id")).alias("first")).select("first.id")
    # The join leaves equal ids together, so taking one row of each shuffles nothing more.
    return rows.select("id", "row").join(first, "id").dropDuplicates(["id"]).select("row.*")
