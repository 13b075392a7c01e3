"""Document fingerprints: a Merkle tree over sections, paragraphs and passages.

A text is cut at blank lines into sections, at line ends into paragraphs, and paragraphs into
passages of some ten words. Where a passage ends depends only on the letters before a space, so
an edit moves the cuts next to it and no others. Each branch carries the digest of what lies
below it: equal roots mean equal texts, and following the branches that differ leads to the edits.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hotelpulse.llm import common

_NEWLINE, _SPACE = 10, 32

#: One space in so many ends a passage, on average.
SPACES_PER_PASSAGE = 8


class Branch(NamedTuple):
    """Part of a text, from byte ``start`` to ``stop``, with the branches below it."""

    digest: bytes
    start: int
    stop: int
    below: list


def _joined(branches: list[Branch]) -> Branch:
    digest = blake2b(b"".join([b.digest for b in branches]), digest_size=16).digest()
    return Branch(digest, branches[0].start, branches[-1].stop, branches)


def merkle_tree(text: str) -> Branch:
    """The root of a text's tree: its branches are sections, then paragraphs, then passages."""
    data = text.encode("utf-8", "surrogatepass")
    codes = np.frombuffer(data, np.uint8)
    lines = np.flatnonzero(codes == _NEWLINE)
    spaces = np.flatnonzero(codes == _SPACE)
    spaces = spaces[spaces > 2]
    mixed = codes[spaces - 1] * np.uint32(73) + codes[spaces - 2] * np.uint32(151) + codes[spaces - 3] * np.uint32(283)
    passages = spaces[(mixed * np.uint32(2654435761) >> np.uint32(16)) % SPACES_PER_PASSAGE == 0]
    cuts = np.union1d(lines, passages) + 1
    bounds = [0, *cuts[cuts < len(data)].tolist(), len(data)]
    sections, paragraphs, leaves = [], [], []
    for start, stop in zip(bounds, bounds[1:]):
        leaves.append(Branch(blake2b(data[start:stop], digest_size=16).digest(), start, stop, []))
        if stop == len(data) or data[stop - 1] == _NEWLINE:
            paragraphs.append(_joined(leaves))
            blank = not data[leaves[0].start : stop].strip()
            leaves = []
            if blank or stop == len(data):
                sections.append(_joined(paragraphs))
                paragraphs = []
    return _joined(sections)


def differing(tree: Branch, other: Branch) -> list[Branch]:
    """The smallest branches of ``tree`` that ``other`` lacks, in order. Each of the other's
    branches matches one at most; nothing below a matched branch is looked at."""
    here, there = [tree], [other]
    left: list[Branch] = []
    while here:
        spare = Counter(b.digest for b in there)
        found: Counter = Counter()
        missing = []
        for b in here:
            if found[b.digest] < spare[b.digest]:
                found[b.digest] += 1
            else:
                missing.append(b)
        left += [b for b in missing if not b.below]
        here = [c for b in missing for c in b.below]
        unmatched = []
        for b in there:
            if found[b.digest]:
                found[b.digest] -= 1
            else:
                unmatched.append(b)
        there = [c for b in unmatched for c in b.below]
    return left


def likeness(tree: Branch, other: Branch, missing: list[Branch]) -> float:
    """Share of two texts' bytes in branches that both have, from 0 to 1, given what the second lacks."""
    if tree.digest == other.digest:
        return 1.0
    return 2 * (tree.stop - sum(b.stop - b.start for b in missing)) / (tree.stop + other.stop)


def spans(missing: list[Branch]) -> list[dict[str, int]]:
    """The byte ranges of branches in order, neighbouring ones joined."""
    out: list[dict[str, int]] = []
    for b in missing:
        if out and out[-1]["stop"] == b.start:
            out[-1]["stop"] = b.stop
        elif b.stop > b.start:
            out.append({"start": b.start, "stop": b.stop})
    return out


def fingerprint_versions(docs: DataFrame, text_col: str, versions: list[str]) -> DataFrame:
    """Fingerprint a text column and other versions of it in the same row.

    The text columns give way to ``fingerprint`` and, for each version v, ``v_fingerprint``,
    ``v_likeness`` and ``v_edits`` (where the text has what the version lacks, as byte ranges).
    Fingerprints are the trees' roots in hexadecimal. A null text counts as empty; two empty
    texts are equal. Other columns pass through unless a new column takes their name.
    """
    new = [T.StructField("fingerprint", T.StringType())]
    ranges = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))
    for v in versions:
        new += [T.StructField(f"{v}_fingerprint", T.StringType()), T.StructField(f"{v}_likeness", T.DoubleType()), T.StructField(f"{v}_edits", ranges)]
    kept = [c for c in docs.columns if c not in (text_col, *versions, *(f.name for f in new))]
    schema = T.StructType([docs.schema[c] for c in kept] + new)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string()] + [pa.string(), pa.float64(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))] * len(versions)
        for batch in common.parts(batches):
            rows = []
            for text, *others in zip(*(common.texts(batch, c) for c in (text_col, *versions))):
                tree = merkle_tree(text)
                row: list = [tree.digest.hex()]
                for other in map(merkle_tree, others):
                    missing = differing(tree, other)
                    row += [other.digest.hex(), likeness(tree, other, missing), spans(missing)]
                rows.append(row)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *columns], names=schema.names)

    return docs.select(*kept, text_col, *versions).mapInArrow(run, schema)
