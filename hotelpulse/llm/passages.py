"""Substring dedup: every byte of a passage that also stands anywhere else goes.

Passages are found by suffix arrays. Sorting every suffix would take many times the corpus, so only
some are kept: those at which the text's own digests are least nearby. Wherever a passage stands,
it has such a suffix, and always the same. Suffixes are sorted by a digest of their first bytes,
for only equal ones matter.

The index grows by batches. The suffix array of a new batch is scanned against those of earlier
batches, side by side in key order; then arrays of equal size are merged, so that n batches leave
about log n arrays. Suffixes that begin alike lead to passages: where the whole stretches around
two of them are equal, all of it is repeated; else their stretches are compared byte for byte.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse import workspace
from hotelpulse.llm import common

#: Bytes of a passage, and those by which a suffix is sorted.
PASSAGE, KEY = 200, 48
#: Batches in which a corpus is indexed.
BATCHES = 4
#: Window starts looked at together.
STEP = 1 << 18
#: Where more different stretches begin alike, their windows are compared as rows of their own.
MOST_STRETCHES = 2000
#: Bytes of stretches that a task compares together.
COMPARED = 4_000_000

_draw = np.random.default_rng(13)
_LETTERS = _draw.integers(0, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS, _INVERSE = (np.cumprod(np.full(STEP + PASSAGE, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 2**64)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Digests:
    """Digests of any stretches of up to STEP + PASSAGE bytes."""

    def __init__(self, text: np.ndarray):
        self.upto = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_LETTERS[text] * _POWERS[: len(text)], out=self.upto[1:])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return _mixed((self.upto[stops] - self.upto[starts]) * _INVERSE[starts])


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column in one array, and the bounds of its values."""
    bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def suffixes(text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """The suffixes to sort, of texts laid end to end: (text, start, windows, key, stretch).

    A window is a place where a passage could start. Each belongs to the suffix of least digest in
    it, and windows of one suffix lie side by side: ``windows`` of them from ``start`` on. Together
    they cover a stretch of the text, known by its digest.
    """
    out = [[np.zeros(0, np.int64)] * 5]
    for begin in range(0, len(text) - PASSAGE + 1, STEP):
        part = text[begin : begin + STEP + PASSAGE - 1]
        digests, places = Digests(part), np.arange(len(part) - KEY + 1)
        keys = digests(places, places + KEY)
        least, wide = (keys >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64), 1
        while 2 * wide <= PASSAGE - KEY + 1:
            least, wide = np.minimum(least[:-wide], least[wide:]), 2 * wide
        rest = PASSAGE - KEY + 1 - wide
        least = np.minimum(least[: len(least) - rest], least[rest:])
        starts = np.arange(begin, begin + len(least))
        of = np.searchsorted(bounds, starts, "right") - 1
        inside = np.flatnonzero(starts + PASSAGE <= bounds[of + 1])
        at = (least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero((np.diff(inside, prepend=-2) != 1) | (np.diff(at, prepend=-1) != 0))
        last = np.append(first[1:], len(inside))[: len(first)] - 1
        begins, ends = inside[first], inside[last]
        of = of[begins]
        out.append([of, begins + begin - bounds[of], ends - begins + 1, keys[at[first]].view(np.int64), digests(begins, ends + PASSAGE).view(np.int64)])
    return tuple(map(np.concatenate, zip(*out)))


def _suffixes(docs: DataFrame) -> DataFrame:
    """(id, place, key, stretch) of the rows (id, text). ``place`` is start * 256 + windows."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.parts(batches):
            of, start, windows, keys, stretches = suffixes(*flat(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(of)), pa.array(start * 256 + windows), pa.array(keys), pa.array(stretches)], names=["id", "place", "key", "stretch"])

    return docs.select("id", "text").mapInArrow(run, "id long, place long, key long, stretch long")


class SuffixIndex:
    """Suffix arrays of the batches added so far, the largest first.

    An array is a table of different keys, bucketed by key, so that scans and merges of arrays read
    them side by side and shuffle nothing.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.levels = spark, []
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _array(self, keys: DataFrame) -> DataFrame:
        name = f"suffixes_{uuid.uuid4().hex}"
        path = f"{workspace.new_run(self.spark, 'passages')}/array"
        keys.write.bucketBy(self.buckets, "key").sortBy("key").option("path", path).saveAsTable(name)
        return self.spark.table(name)

    def add(self, batch: DataFrame) -> DataFrame:
        """Add the suffixes of a batch. Gives the keys that it has twice or shares with earlier ones."""
        own = self._array(batch.groupBy("key").agg((F.count("*") > 1).alias("twice")))
        found = [own.filter("twice").select("key"), *(own.join(level, "key").select("key") for _, level in self.levels)]
        found = workspace.stored(reduce(DataFrame.union, found), "passages")
        size, array = 1, own.select("key")
        while self.levels and self.levels[-1][0] == size:
            size, array = 2 * size, self._array(self.levels.pop()[1].join(array, "key", "full").select("key"))
        self.levels.append((size, array))
        return found


def repeated_windows(keys: np.ndarray, text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of stretches laid end to end, the windows that another stretch of the same key has too, as
    runs: (stretch, first window, window after the last)."""
    of, window = _each_window(bounds)
    found = _windows(text, bounds[of] + window)
    order = np.argsort(found ^ _mixed(keys.view(np.uint64))[of])
    same = (found[order[1:]] == found[order[:-1]]) & (keys[of[order[1:]]] == keys[of[order[:-1]]])
    repeated = np.zeros(len(of), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    at = np.flatnonzero(repeated)
    starts = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(of[at], prepend=-1) != 0))
    stops = np.append(starts[1:], len(at))[: len(starts)] - 1
    return of[at[starts]], window[at[starts]], window[at[stops]] + 1


def _each_window(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window of stretches laid end to end, its stretch and its place there."""
    counts = np.diff(bounds) - PASSAGE + 1
    of = np.repeat(np.arange(len(counts)), counts)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)


def _windows(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Digests of the windows that start at rising places."""
    out = [np.zeros(0, np.uint64)]
    for begin in range(0, len(text), STEP):
        own = starts[slice(*np.searchsorted(starts, [begin, begin + STEP]))] - begin
        out.append(Digests(text[begin : begin + STEP + PASSAGE - 1])(own, own + PASSAGE))
    return np.concatenate(out)


_MARKS = "id long, start long, stop long"


def _compared(stretches: DataFrame) -> DataFrame:
    """(id, start, stop) of the repeated windows of stretches (key, copies, id, place, text) that
    stand only once as a whole."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            held += [batch] if batch is not None else []
            size = sum(b.nbytes for b in held)
            if not size or batch is not None and size < COMPARED:
                continue
            rows = pa.concat_batches(held)
            keys = rows.column("key").to_numpy()
            # The last key may go on in the next batch.
            whole = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
            held = [rows.slice(whole)]
            of, first, last = repeated_windows(keys[:whole], *flat(rows.column("text").slice(0, whole)))
            single = rows.column("copies").to_numpy()[of] == 1
            of, first, last = of[single], first[single], last[single]
            start = rows.column("place").to_numpy()[of] // 256
            yield pa.RecordBatch.from_arrays([rows.column("id").take(pa.array(of)), pa.array(start + first), pa.array(start + last - 1 + PASSAGE)], names=["id", "start", "stop"])

    rows = stretches.select("key", "copies", "id", "place", "text").repartition("key").sortWithinPartitions("key")
    return rows.mapInArrow(run, _MARKS)


def _compared_by_rows(stretches: DataFrame) -> DataFrame:
    """The same with a row for each window, so that a key can have any number of stretches."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.parts(batches):
            text, bounds = flat(batch.column("text"))
            of, window = _each_window(bounds)
            digests = pa.array(_windows(text, bounds[of] + window).view(np.int64))
            start = batch.column("place").to_numpy()[of] // 256 + window
            key, copies, ids = (batch.column(c).take(pa.array(of)) for c in ("key", "copies", "id"))
            yield pa.RecordBatch.from_arrays([key, digests, copies, ids, pa.array(start)], names=["key", "window", "copies", "id", "start"])

    rows = stretches.select("key", "copies", "id", "place", "text").mapInArrow(run, "key long, window long, copies long, id long, start long")
    repeated = rows.groupBy("key", "window").agg(F.sum("copies").alias("all")).filter("all > 1").drop("all")
    return rows.filter("copies = 1").join(repeated, ["key", "window"]).select("id", "start", (F.col("start") + PASSAGE).alias("stop"))


def _cut_out(by_id: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts of stretches (id, place, key, copies), cut out of the rows (row, id, text)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.parts(batches):
            out = []
            for i, text, stretches in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "stretches"))):
                for s in stretches:
                    start, windows = divmod(s["place"], 256)
                    out.append((s["key"], s["copies"], i, s["place"], text[start : start + windows - 1 + PASSAGE]))
            types = pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["key", "copies", "id", "place", "text"])

    lists = wanted.groupBy("id").agg(F.collect_list(F.struct("key", "copies", "place")).alias("stretches"))
    return by_id.join(lists, "id").mapInArrow(run, "key long, copies long, id long, place long, text binary")


def repeated_passages(by_id: DataFrame, batches: int = BATCHES) -> DataFrame:
    """(id, start, stop): stretches of the rows (row, id, text) that repeated passages cover."""
    spark = by_id.sparkSession
    found = workspace.stored(_suffixes(by_id), "passages")
    index = SuffixIndex(spark)
    batch = F.pmod(F.xxhash64("id"), F.lit(batches))
    shared = reduce(DataFrame.union, [index.add(found.filter(batch == i)) for i in range(batches)]).distinct()
    found = workspace.stored(found.join(workspace.stored(shared, "passages"), "key"), "passages")

    stretches = found.groupBy("key", "stretch").agg(F.count("*").alias("copies"), F.min(F.struct("id", "place")).alias("first"))
    stretches = workspace.stored(stretches, "passages")
    whole = found.join(stretches.filter("copies > 1").select("key", "stretch"), ["key", "stretch"])
    start = F.shiftright("place", 8)
    whole = whole.select("id", start.alias("start"), (start + F.col("place").bitwiseAND(F.lit(255).cast("long")) - 1 + PASSAGE).alias("stop"))

    # Stretches that begin alike but differ may share some of their windows.
    several = stretches.groupBy("key").agg(F.count("*").alias("different"), F.min("copies").alias("least")).filter("different > 1 and least = 1")
    open_ones = stretches.join(several, "key").select("key", "copies", "different", "first.id", "first.place")
    few, many = (_cut_out(by_id, open_ones.filter(F.col("different") > MOST_STRETCHES if above else F.col("different") <= MOST_STRETCHES)) for above in (False, True))
    return whole.union(_compared(few)).union(_compared_by_rows(many))


def drop_passages(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Remove from rows (row, text) every byte that a repeated passage covers: (row, kept, removed).

    A passage is a string of 200 bytes that starts at two places or more, in one text or several;
    passages may overlap. All its places lose it. Texts are taken as UTF-8; ``kept`` is binary, for
    a cut may part a character, and ``removed`` has the bounds of what went, in bytes. A null text
    counts as empty. Repeated rows are each other's copies, so their passages go from both.
    """
    rows = docs.select("row", F.xxhash64("row", "text").alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    marks = repeated_passages(rows.repartition("id"), batches).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("marks"))
    rows = rows.repartition("id").join(marks, "id", "left")
    schema = rows.select("row", F.col("text").alias("kept"), F.col("marks").alias("removed")).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        for batch in common.parts(batches):
            kept, removed = [], []
            for text, marks in zip(batch.column("text").to_pylist(), batch.column("marks").to_pylist()):
                own: list[dict[str, int]] = []
                for mark in sorted(marks or (), key=itemgetter("start")):
                    if own and mark["start"] <= own[-1]["stop"]:
                        own[-1]["stop"] = max(own[-1]["stop"], mark["stop"])
                    else:
                        own.append(mark)
                bounds = [0, *(x for r in own for x in (r["start"], r["stop"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
                removed.append(own)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(kept, pa.binary()), pa.array(removed, spans)], names=["row", "kept", "removed"])

    return rows.mapInArrow(run, schema)


def document_passages(docs: DataFrame) -> DataFrame:
    """Per document (doc_id) what repeated passages take from it: its bytes, those removed, in how
    many places, and a digest of the rest."""
    out = drop_passages(docs.select(F.struct("doc_id").alias("row"), "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"])
    return out.select("row.doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_passages(common.documents(spark, data_dir))
