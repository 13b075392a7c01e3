"""Substring dedup: passages that many documents share stay in the first one only.

Texts are cut into units: lines, the clauses in them, and pieces of long clauses. Units are normalised and their
digests grouped over all documents; the document of the lowest id keeps a unit, and the others
lose it where enough such units follow each other to make a passage. What goes is reported by its
place in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse import workspace
from hotelpulse.llm import common

#: Repeated units are removed where they add up to so many words in a row.
PASSAGE_WORDS = 25
#: A shorter unit is only taken as repeated along with what follows, up to so many words.
UNIT_WORDS = 8

# A unit ends at a line end, after a clause or sentence, and before a capitalised word.
_CUT = re.compile(r"\n|(?<=[.!?,;:]) | (?=[A-ZÀ-ÖØ-Þ][^A-ZÀ-ÖØ-Þ])")

#: Further than so many characters from any such end, one space in so many ends a unit too. Only
#: the letters before a space decide, so a passage is cut alike in every document that has it.
LONG_CLAUSE, SPACES_PER_PIECE = 50, 4


def _cuts(text: str) -> list[int]:
    """Where units end within a text."""
    cuts = [m.end() for m in _CUT.finditer(text)]
    if max(b - a for a, b in zip([0, *cuts], [*cuts, len(text)])) < 2 * LONG_CLAUSE:
        return cuts
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) | np.uint32(32)  # letter case ignored
    spaces = np.flatnonzero(codes == 32)
    spaces = spaces[spaces > 4]
    mixed = sum(codes[spaces - i] * np.uint32(f) for i, f in enumerate((73, 151, 283, 419, 547), 1))
    pieces = spaces[(mixed * np.uint32(2654435761) >> np.uint32(16)) % SPACES_PER_PIECE == 0] + 1
    ends = np.array([0, *cuts, len(text) + 1])
    after = np.searchsorted(ends, pieces, "right")
    pieces = pieces[np.minimum(pieces - ends[after - 1], ends[after] - pieces) >= LONG_CLAUSE]
    return np.union1d(np.array(cuts, np.int64), pieces).tolist()


def units(text: str) -> tuple[list[int], list[int], list[int]]:
    """The bounds of a text's units, the number of words up to each bound, and their digests."""
    bounds = [0, *_cuts(text), len(text)]
    split = [text[a:b].lower().split() for a, b in zip(bounds, bounds[1:])]
    upto = list(accumulate(map(len, split), initial=0))
    digests = []
    for i, words in enumerate(split):
        if 0 < len(words) < UNIT_WORDS:
            words = list(words)
            for after in split[i + 1 : i + UNIT_WORDS]:
                words += after
                if len(words) >= UNIT_WORDS:
                    break
            words = [str(len(split[i])), *words[:UNIT_WORDS]]
        digests.append(int.from_bytes(blake2b(" ".join(words).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True))
    return bounds, upto, digests


def _without(text: str, elsewhere: set[int], passage_words: int) -> tuple[str, list[dict[str, int]]]:
    """The text without passages of repeated units, and where they were."""
    bounds, upto, digests = units(text)
    seen: set[int] = set()
    removed: list[dict[str, int]] = []
    run = 0  # first unit of the current run of repeated ones
    for i, digest in enumerate([*digests, None]):
        if digest is not None and (digest in elsewhere or digest in seen or upto[i] == upto[i + 1] and i > run):
            seen.add(digest)
            continue
        if upto[i] - upto[run] >= passage_words:
            removed.append({"start": bounds[run], "stop": bounds[i]})
        run = i + 1
        seen.add(digest)
    kept = [0, *(x for r in removed for x in (r["start"], r["stop"])), len(text)]
    return "".join(text[a:b] for a, b in zip(kept[::2], kept[1::2])), removed


def _digests(docs: DataFrame) -> DataFrame:
    """(unit, id): the different units of each row (id, text), blank ones left out."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blank = units("")[2][0]
        for batch in common.parts(batches):
            found = [list({*units(t)[2]} - {blank}) for t in common.texts(batch, "text")]
            ids = np.repeat(batch.column("id").to_numpy(), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array([d for f in found for d in f], pa.int64()), pa.array(ids, pa.int64())], names=["unit", "id"])

    return docs.select("id", "text").mapInArrow(run, "unit long, id long")


def drop_repeats(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Remove repeated passages from rows (row, id, text): (row, text, removed).

    ``removed`` holds the passages' places in the original text, in characters. A passage stays in
    the document of the lowest id, at its first place there. Rows of the same id are one document
    to each other and keep the same. Null texts stay null; texts may become empty.
    """
    found = workspace.stored(_digests(docs), "repeats")
    # One row for each unit, however many documents share it, and only units that two have.
    first = found.groupBy("unit").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last").drop("last")
    later = found.join(first, "unit").filter("id > first").groupBy("id").agg(F.collect_list("unit").alias("elsewhere"))
    rows = docs.join(later, "id", "left").select("row", "text", "elsewhere")
    schema = rows.select("row", "text", F.expr("cast(null as array<struct<start: bigint, stop: bigint>>)").alias("removed")).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        for batch in common.parts(batches):
            pairs = zip(batch.column("text").to_pylist(), batch.column("elsewhere").to_pylist())
            out = [(None, []) if t is None else _without(t, set(e or ()), passage_words) for t, e in pairs]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([t for t, _ in out], pa.string()), pa.array([r for _, r in out], spans)], names=["row", "text", "removed"])

    return rows.mapInArrow(run, schema)


def document_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, text, removed) of each document without the passages that earlier ones hold."""
    rows = docs.select(F.struct("doc_id").alias("row"), common.known_as().alias("id"), "text")
    return drop_repeats(rows).select("row.doc_id", "text", "removed")


def document_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_repeats(common.documents(spark, data_dir))
