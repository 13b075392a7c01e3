"""Approximate nearest neighbours by a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under one of its leaves. A
query walks the tree best bin first: a priority queue always opens the branch whose centre is
nearest. How many leaves to visit is calibrated: for some queries the true neighbours are found
by looking at all vectors, and visits widen until enough of them lie in visited leaves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotelpulse import tables, workspace
from hotelpulse.llm import common

NEIGHBOURS = 20
#: Share of the true neighbours that the calibrated search has to find.
RECALL = 0.97
#: Queries compared with all vectors to calibrate.
CALIBRATING = 200
#: Vectors that the tree is fitted on, at most.
SAMPLE = 50_000
#: Branches of a node, and the vectors that a leaf should hold; at most LEAVES leaves.
BRANCHES, LEAF_SIZE, LEAVES = 8, 1000, 4096
#: Vectors of a leaf, and queries that visit it, that one task compares; more are split.
BLOCK, VISITORS = 20_000, 20_000


class Tree:
    """Centres of all nodes, each node's children, and each leaf's number (or -1)."""

    def __init__(self, sample: np.ndarray, leaf_size: float):
        self.centres: list[np.ndarray] = [sample.mean(0)]
        self.children: list[list[int]] = [[]]
        self._split(0, sample, max(2.0, leaf_size), np.random.default_rng(5))
        self.leaf = np.full(len(self.centres), -1)
        ends = [i for i, c in enumerate(self.children) if not c]
        self.leaf[ends] = range(len(ends))
        self.matrix = np.array(self.centres)

    def _split(self, node: int, own: np.ndarray, leaf_size: float, draw: np.random.Generator) -> None:
        if len(own) <= leaf_size:
            return
        k = min(BRANCHES, -(-len(own) // int(leaf_size)))
        centres = own[draw.choice(len(own), max(2, k), replace=False)]
        for _ in range(8):
            nearest = _nearest(own, centres)
            centres = np.array([own[nearest == j].mean(0) if (nearest == j).any() else c for j, c in enumerate(centres)])
        nearest = _nearest(own, centres)
        groups = [own[nearest == j] for j in range(len(centres))]
        if max(map(len, groups)) == len(own):
            return  # too alike to part
        for group, centre in zip(groups, centres):
            if len(group):
                self.centres.append(centre)
                self.children.append([])
                self.children[node].append(len(self.centres) - 1)
                self._split(len(self.centres) - 1, group, leaf_size, draw)

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest child at every step down."""
        out = np.empty(len(vectors), np.int64)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if not self.children[node]:
                out[rows] = self.leaf[node]
                continue
            nearest = _nearest(vectors[rows], self.matrix[self.children[node]])
            todo += [(c, rows[nearest == j]) for j, c in enumerate(self.children[node]) if (nearest == j).any()]
        return out

    def visits(self, query: np.ndarray, leaves: int, held: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first leaves that a best-bin-first walk reaches: so many at least, and more until
        they hold ``least`` vectors, where ``held`` has the number in each."""
        queue, out, found = [(0.0, 0)], [], 0
        near = self.matrix @ query
        while queue and (len(out) < leaves or found < least):
            _, node = heappop(queue)
            if not self.children[node]:
                out.append(int(self.leaf[node]))
                found += int(held[out[-1]]) if least else 0
            for child in self.children[node]:
                heappush(queue, (-near[child], child))
        return out


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centres.T - (centres**2).sum(1) / 2, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """(id, ids, vector): each different vector with the smallest ids that have it. Ties go to
    smaller ids, so more than ``k`` + 1 of them can never be among a query's neighbours."""
    value = F.col("vector")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(value, lambda x: x != 0)
    usable = vectors.filter(F.col("id").isNotNull() & usable)
    size = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.filter(F.size("vector") == (size["n"] if size else 0))
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    kept = usable.withColumn("place", place).filter(F.col("place") <= k + 1)
    return kept.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")).select(F.col("ids")[0].alias("id"), "ids", "vector")


def _best(scores: np.ndarray, ids: pa.ListArray, most: int) -> pa.ListArray:
    """For each row of scores the ``most`` best finds, an id for each copy of a vector. Columns
    belong to vectors in the order of ``ids``."""
    each, copies = ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy())
    by_id = np.argsort(each)
    each, scores = each[by_id], np.repeat(scores, copies, axis=1)[:, by_id]
    worst = max(0, len(each) - most)
    rows, columns = np.nonzero(scores >= np.partition(scores, worst, axis=1)[:, worst, None])
    values = -scores[rows, columns]
    order = np.lexsort((columns, values, rows))
    rows, columns, values = rows[order], columns[order], values[order]
    first = np.arange(len(rows)) - np.searchsorted(rows, rows) < most
    ends = np.searchsorted(rows[first], np.arange(len(scores) + 1))
    return pa.ListArray.from_arrays(ends.astype(np.int32), pa.StructArray.from_arrays([values[first], each[columns[first]]], names=["less", "id"]))


_FOUND = "array<struct<less: double, id: bigint>>"
_FOUND_ARROW = pa.list_(pa.struct([("less", pa.float64()), ("id", pa.int64())]))
_QUERIES_AT_A_TIME = 500


def _merged(most: int) -> Column:
    """The best of several lists of finds."""
    return F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, most).alias("found")


def _all_compared(base: DataFrame, queries: np.ndarray, most: int) -> DataFrame:
    """(query: row number, found) over all vectors, for few queries."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _best(queries @ _matrix(batch.column("vector")).T, batch.column("ids"), most)
                yield pa.RecordBatch.from_arrays([pa.array(range(len(found)), pa.int64()), found], names=["query", "found"])

    return base.select("ids", "vector").mapInArrow(run, f"query long, found {_FOUND}").groupBy("query").agg(_merged(most))


def calibrated_visits(tree: Tree, filed: DataFrame, k: int, recall: float) -> int:
    """The number of leaves to visit so that queries find that share of their true neighbours."""
    chosen = filed.orderBy(F.xxhash64("id", F.lit(3)), "id").limit(CALIBRATING).select("id", "vector").collect()
    queries = np.array([r["vector"] for r in chosen], float)
    truth = _all_compared(filed, queries, k + 1).select("query", F.explode("found.id").alias("member"))
    members = filed.select("leaf", F.explode("ids").alias("member"))
    places = []
    order = [{leaf: i for i, leaf in enumerate(tree.visits(q, len(tree.matrix)))} for q in queries]
    for row in members.join(F.broadcast(truth), "member").collect():  # k + 1 for each calibrating query
        if row["member"] != chosen[row["query"]]["id"]:
            places.append(order[row["query"]][row["leaf"]])
    places.sort()
    return places[min(len(places) - 1, int(recall * len(places)))] + 1 if places else len(order[0])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query id among the vectors (id, vector) the ``k``
    others of largest inner product, or all others if fewer; ties go to smaller ids.

    Vectors that are null, zero, of another length than most, or hold a null or non-finite number
    take no part, and neither do rows without an id. Equal vectors are compared once, however many
    there are. An id given to several vectors stands for each of them.
    """
    spark = vectors.sparkSession
    base = workspace.stored(distinct_vectors(vectors, k), "vector_search")
    count = base.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not count:
        return spark.createDataFrame([], schema)
    sample = base.select("vector") if count <= SAMPLE else base.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector")
    sample = _matrix(sample.toArrow().column("vector").combine_chunks())
    tree = Tree(sample, max(LEAF_SIZE, count / LEAVES) * len(sample) / count)
    shared = spark.sparkContext.broadcast(tree)

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(shared.value.file(_matrix(batch.column("vector")))))

    filed = workspace.stored(base.mapInArrow(file, "id long, ids array<long>, vector array<double>, leaf long"), "vector_search")
    leaves = calibrated_visits(tree, filed, k, recall)
    sizes = workspace.stored(filed.groupBy("leaf").agg(F.count("*").alias("vectors"), F.sum(F.size("ids")).alias("ids")), "vector_search")
    held = np.zeros(int(tree.leaf.max()) + 1, np.int64)
    for row in sizes.collect():  # a few thousand leaves at most
        held[row["leaf"]] = row["ids"]

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.parts(batches, 2000):
            visits = [shared.value.visits(q, leaves, held, k + 1) for q in _matrix(batch.column("vector"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(visits, pa.list_(pa.int64()))], names=["query", "vector", "leaves"])

    # Queries of equal vectors share one search.
    asked = vectors.join(queries, "id").select("id", "vector").join(base.select("vector", F.col("id").alias("query")), "vector").select("id", "query")
    asked = workspace.stored(asked.distinct(), "vector_search")
    walks = filed.join(asked.select(F.col("query").alias("id")).distinct(), "id").select("id", "vector").mapInArrow(walk, "query long, vector array<double>, leaves array<long>")
    walks = workspace.stored(walks.select("query", "vector", F.explode("leaves").alias("leaf")), "vector_search")
    # Every block of a leaf's vectors meets every block of its visitors.
    visitors = walks.groupBy("leaf").agg(F.ceil(F.count("*") / VISITORS).cast("int").alias("m"))
    blocks = sizes.select("leaf", F.ceil(F.col("vectors") / BLOCK).cast("int").alias("n")).join(visitors, "leaf")

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    members = filed.join(blocks, "leaf").select("leaf", F.pmod(F.xxhash64("id"), "n").cast("int").alias("block"), each("m").alias("visit"), "ids", "vector")
    visiting = walks.join(blocks, "leaf").select("leaf", each("n").alias("block"), F.pmod(F.xxhash64("query"), "m").cast("int").alias("visit"), "query", "vector")

    def compare(visitors: pa.Table, own: pa.Table) -> pa.Table:
        if not len(visitors) or not len(own):
            return pa.table({"query": pa.array([], pa.int64()), "found": pa.array([], _FOUND_ARROW)})
        asking, theirs, ids = _matrix(visitors.column("vector").combine_chunks()), _matrix(own.column("vector").combine_chunks()).T, own.column("ids").combine_chunks()
        found = [_best(asking[i : i + _QUERIES_AT_A_TIME] @ theirs, ids, k + 1) for i in range(0, len(asking), _QUERIES_AT_A_TIME)]
        return pa.table({"query": visitors.column("query"), "found": pa.chunked_array(found)})

    found = visiting.groupBy("leaf", "block", "visit").cogroup(members.groupBy("leaf", "block", "visit")).applyInArrow(compare, f"query long, found {_FOUND}")
    best = found.groupBy("query").agg(_merged(k + 1))
    others = F.slice(F.filter("found", lambda f: f["id"] != F.col("id")), 1, k)
    return asked.join(best, "query").select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "f")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("f.id").alias("vec_id"), (-F.col("f.less")).alias("score")
    )


def embedding_neighbours(embeddings: DataFrame) -> DataFrame:
    """The nearest others of every twentieth vector by id."""
    vectors = embeddings.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    return nearest(vectors, embeddings.filter("vec_id % 20 = 0").select(F.col("vec_id").alias("id")).distinct())


def embedding_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return embedding_neighbours(spark.read.parquet(tables.path(data_dir, "embeddings")))
