"""Quality classifier by pairwise ranking (Bradley-Terry).

Training pairs a good document with a bad one and asks that the good one score higher: logistic
loss on the difference of their features. Scores so learnt order documents; a cut where the
training scores part good from bad best turns the order into a decision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse import workspace
from hotelpulse.llm import common

#: In training, documents whose sums differ by less than this are compared as one group...
STEP = 1 / 64
#: ...or by less than such a part of the range that sums can have.
MOST_STEPS = 4096
#: Places in that range at which good and bad may be parted.
CUTS = 1 << 16
#: The score from which a document is accepted.
ACCEPTED = 0.3

_SIGNS = [b"!?", b".,;:", b"#$%&*@", b"|<>{}[]\\/_=~^", b"'\"()-"]


def features(text: str) -> list[float]:
    """What the writing of a text looks like: its length, the share of its kinds of characters,
    and how much it repeats words and lines. Shares are from 0 to 1; all are 0 for an empty text."""
    data = text.encode("utf-8", "surrogatepass")
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(1, len(data))
    upper, lower, digits = seen[65:91].sum(), seen[97:123].sum(), seen[48:58].sum()
    words = text.split()
    n = max(1, len(words))
    lines = text.split("\n")
    return [
        np.log1p(len(words)),
        upper / max(1, upper + lower),
        digits / size,
        seen[128:].sum() / size,
        *(seen[list(s)].sum() / size for s in _SIGNS),
        (seen[32] + seen[10]) / size,
        min(1.0, len(text) / n / 50),
        len(set(words)) / n ** 0.8 if words else 0.0,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
    ]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


@dataclass
class Ranking:
    """A fitted model: features are scaled, weighted and summed; ``cut`` is the accepting sum."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float = 0.0

    def scaled(self, x: np.ndarray) -> np.ndarray:
        # Beyond eight standard deviations a feature says no more.
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def sums(self, x: np.ndarray) -> np.ndarray:
        return self.scaled(x) @ self.weights

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1, rising with the sums; the cut scores ACCEPTED."""
        return 1 / (1 + np.exp(-np.clip(self.sums(x) - self.cut + np.log(ACCEPTED / (1 - ACCEPTED)), -30, 30)))


def _pair_sums(rows: DataFrame, model: Ranking) -> dict[bool, np.ndarray]:
    """For good and bad documents a row for each step of their sums: how many, and the totals of
    their scaled features and of the products of these. One pass over the rows."""
    size = len(model.weights)
    width = max(STEP, 16 * float(np.abs(model.weights).sum()) / MOST_STEPS)
    first, second = np.triu_indices(size)
    names = [f"m{i}" for i in range(1 + size + len(first))]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in common.parts(batches, 10_000):
            x = model.scaled(_matrix(batch.column("features"), size))
            group = 2 * np.floor(x @ model.weights / width).astype(int) + batch.column("good").to_numpy(zero_copy_only=False)
            order = np.argsort(group, kind="stable")
            groups, starts = np.unique(group[order], return_index=True)
            x = x[order]
            for g, total in zip(groups.tolist(), np.add.reduceat(np.column_stack([np.ones(len(x)), x, x[:, first] * x[:, second]]), starts)):
                totals[g] = totals.get(g, 0) + total
        columns = np.array([*totals.values()]).reshape(-1, len(names)).T
        yield pa.RecordBatch.from_arrays([pa.array([*totals], pa.int64()), *map(pa.array, columns)], names=["step", *names])

    found = rows.mapInArrow(run, "step long, " + ", ".join(f"{m} double" for m in names)).groupBy("step").agg(*[F.sum(m) for m in names]).collect()
    found = np.array(sorted(found), float).reshape(-1, 1 + len(names))
    return {good: found[found[:, 0] % 2 == good, 1:] for good in (True, False)}


def _slope_and_curve(good: np.ndarray, bad: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivative of the mean logistic loss over all pairs of a good and a bad document."""
    size = len(weights)
    (n, x, xx), (m, y, yy) = ((t[:, 0], t[:, 1 : 1 + size], t[:, 1 + size :]) for t in (good, bad))
    p = 1 / (1 + np.exp(np.clip((x @ weights / n)[:, None] - y @ weights / m, -30, 30)))  # that the bad one wins
    pairs = n.sum() * m.sum()
    slope = ((n @ p) @ y - (p @ m) @ x) / pairs
    p *= 1 - p
    curve = np.zeros((size, size))
    curve[np.triu_indices(size)] = (p @ m) @ xx + (n @ p) @ yy
    curve += np.triu(curve, 1).T
    between = x.T @ p @ y
    return slope, (curve - between - between.T) / pairs


def _best_cut(rows: DataFrame, model: Ranking) -> float:
    """The sum that parts good from bad with the fewest errors; of several, the middle one."""
    width = max(1e-9, 16 * float(np.abs(model.weights).sum()) / CUTS)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = model.sums(_matrix(batch.column("features"), len(model.weights)))
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(sums)], names=["good", "sum"])

    steps = rows.mapInArrow(run, "good boolean, sum double").groupBy(F.floor(F.col("sum") / width).alias("step"))
    found = steps.agg(F.count_if("good"), F.count_if(~F.col("good")), F.min("sum"), F.max("sum")).collect()
    _, good, bad, low, high = np.array(sorted(found), float).T
    # Errors if the k lowest steps are refused: good ones refused and bad ones accepted.
    errors = np.concatenate([[0], np.cumsum(good)]) + np.concatenate([np.cumsum(bad[::-1])[::-1], [0]])
    refused = np.concatenate([[0], np.cumsum(good + bad)])
    best = np.flatnonzero(errors == errors.min())
    k = best[np.abs(refused[best] - refused[best].mean()).argmin()]
    return float((high[max(k - 1, 0)] if k else low[0]) + (low[k] if k < len(low) else high[-1])) / 2


def fit(rows: DataFrame, ridge: float = 1e-3) -> Ranking:
    """Learn from all rows (good, features): the weights from every pair of a good and a bad
    document, then the sum that best parts good from bad.

    Pairs are not formed. Documents of nearly equal sums win and lose alike, so a pass adds up
    the features of each step of the sums, and steps are compared instead.
    """
    size = len(features(""))
    each = [F.col("features")[i] for i in range(size)]
    found = rows.agg(F.count_if("good"), F.count_if(~F.col("good")), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    num_good, num_bad = found[:2]
    mean, spread = np.array([v or 0.0 for v in found[2:]]).reshape(2, size)
    model = Ranking(mean, spread + 1e-6, np.zeros(size))
    if not num_good or not num_bad:
        model.cut = 1.0 if num_bad else -1.0  # nothing to compare: all alike
        return model
    for _ in range(25):  # Newton's method on the mean logistic loss
        sums = _pair_sums(rows, model)
        slope, curve = _slope_and_curve(sums[True], sums[False], model.weights)
        step = np.linalg.solve(curve + ridge * np.eye(size), slope + ridge * model.weights)
        model.weights = model.weights - step
        if np.abs(step).max() < 1e-3:
            break
    model.cut = _best_cut(rows, model)
    return model


def _with_features(rows: DataFrame, carried: list[str]) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.parts(batches):
            values = pa.array([features(t) for t in common.texts(batch, "text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*map(batch.column, carried), values], names=[*carried, "features"])

    schema = rows.select(*carried, F.array(F.lit(0.0)).alias("features")).schema
    return rows.select(*carried, "text").mapInArrow(run, schema)


def train(docs: DataFrame, labels: DataFrame, learnable: Column | None = None) -> Ranking:
    """Fit on all labelled documents (``doc_id``, ``quality`` 0 or 1) for which ``learnable`` holds.
    Texts stay where they are: only their features meet the labels."""
    known = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    if learnable is not None:
        known = known.filter(learnable)
    known = known.select("doc_id", (F.col("quality") == 1).alias("good"))
    found = _with_features(docs.select("doc_id", "text"), ["doc_id"]).join(known, "doc_id").select("good", "features")
    return fit(workspace.stored(found, "quality_ranking"))


def score(docs: DataFrame, model: Ranking, carried: list[str]) -> DataFrame:
    """The carried columns and the ``score`` of each row's ``text``, null or empty ones included."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.parts(batches):
            x = np.array([features(t) for t in common.texts(batch, "text")])
            yield pa.RecordBatch.from_arrays([*map(batch.column, carried), pa.array(model.scores(x))], names=[*carried, "score"])

    schema = docs.select(*carried, F.lit(0.0).alias("score")).schema
    return docs.select(*carried, "text").mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, kept from training to measure it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of each document, learnt from labels that aren't held out."""
    model = train(docs, labels, ~held_out())
    scored = score(docs.select("doc_id", "text"), model, ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_quality(common.documents(spark, data_dir), common.labels(spark, data_dir))


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with all their columns."""
    rows = common.packed(docs, text=docs["text"])
    return score(rows, train(docs, labels), ["row"]).filter(F.col("score") >= ACCEPTED).select("row.*")
