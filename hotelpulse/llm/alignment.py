"""Cross-tokenizer alignment: which tokens of two vocabularies stand for the same stretch of text.

Where tokens of both kinds end at the same byte, a text is cut into groups; tokens of one group are
linked. To tell which links are usual, every pair of token ids is counted over the whole corpus by
external counting: tasks sort the (pair, document) records of a chunk of documents and write them
as compressed runs, parted by the radix of the first id. A k-way merge with a heap sums up the
counts of the runs of a radix. Pairs of one first id follow each other there, so one walk finds
each id's most frequent partner. Counts then flow back along the runs to the documents.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from hashlib import sha256
from heapq import heapify, heappop, heapreplace
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse import workspace
from hotelpulse.llm import common

FILE_A, FILE_B = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: How a byte-level vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: First ids are dealt to so many parts.
RADIXES = 64
#: Keys that a merge takes from a run at a time.
BLOCK = 16_384


class Limits(NamedTuple):
    """How much is handled at once."""

    #: A chunk of documents ends after so many documents or links.
    docs: int = 4096
    links: int = 4_000_000
    #: Runs merged by one task.
    fan_in: int = 128
    #: Larger groups of tokens are counted by their different ids, not token by token.
    group: int = 4096



def read_byte_level(path: str) -> dict[bytes, int]:
    """The tokens of a byte-level BPE file by their bytes. Ids must follow the order of merges."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    # Printable bytes stand for themselves, the others for the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    made = [model["vocab"][a + b] for a, b in merges]
    if made != sorted(made):
        raise ValueError(f"ids of {path} don't follow its merges")
    return {bytes(map(of.__getitem__, t)): i for t, i in model["vocab"].items() if i < 256 + len(merges)}


def _piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    named = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(named)]


class Aligner:
    """Both tokenizers, ready to use in one process."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.tokens = tokens, _piece_bytes(self.b)
        self.sizes = [np.array([*map(len, t)]) for t in self.tokens]
        self.names = [np.array([*map(str, range(len(t)))], "S").view(np.uint8).reshape(len(t), -1) for t in self.tokens]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both encodings of each text with a space before it; none where one of them loses bytes."""
        spaced = [" " + t for t in texts]
        a = [self.a.encode_to_numpy(t, disallowed_special=()).astype(np.int64) if len(t) > 1 else np.zeros(0, np.int64) for t in spaced]
        b = [ids.astype(np.int64) for ids in self.b.encode(texts, return_type="numpy", num_threads=1)]
        for i, text in enumerate(spaced):
            whole = text.encode()
            if any(b"".join(map(tokens.__getitem__, ids[i].tolist())) != whole for tokens, ids in zip(self.tokens, (a, b))):
                a[i] = b[i] = np.zeros(0, np.int64)
        return a, b


_aligners: dict[bytes, Aligner] = {}


def _aligner(key: bytes, files: Broadcast) -> Aligner:
    """A worker process sets the tokenizers up once."""
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(*files.value)
    return _aligners[key]


def _firsts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


class Groups:
    """The aligned tokens of several texts: groups, digests and links."""

    def __init__(self, aligner: Aligner, texts: list[str]):
        encoded = aligner.encode(texts)
        self.counts = [np.array([*map(len, ids)]) for ids in encoded]
        self.ids = [np.concatenate(ids) for ids in encoded]
        ends = [np.cumsum(size[ids]) for size, ids in zip(aligner.sizes, self.ids)]
        marks = np.zeros(max(int(e[-1]) if len(e) else 0 for e in ends) + 1, np.int8)
        for bit, e in enumerate(ends, 1):
            marks[e] += bit
        self.last = [marks[e] == 3 for e in ends]
        self.group = [np.cumsum(last) - last for last in self.last]
        groups = int(self.last[0].sum())
        self.sizes = [np.bincount(g, minlength=groups) for g in self.group]
        self.doc = np.repeat(np.arange(len(texts)), self.counts[0])[self.last[0]]
        self.groups = np.bincount(self.doc, minlength=len(texts))
        self.links = np.zeros(len(texts), np.int64)
        np.add.at(self.links, self.doc, self.sizes[0] * self.sizes[1])
        self.names = aligner.names

    def digests(self) -> list[str]:
        """A digest of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        upto = [np.cumsum(s) for s in self.sizes]
        places = [np.arange(len(self.ids[0])) + (upto[1] - self.sizes[1])[self.group[0]], np.arange(len(self.ids[1])) + upto[0][self.group[1]]]
        width = max(n.shape[1] for n in self.names)
        written = np.zeros((sum(map(len, places)), width + 1), np.uint8)
        for place, ids, names, last, end in zip(places, self.ids, self.names, self.last, b"|;"):
            written[place, : names.shape[1]] = names[ids]
            written[place, width] = np.where(last, end, ord(","))
        bounds = np.concatenate([[0], np.cumsum(self.counts[0] + self.counts[1])])
        lines = [written[a:b].reshape(-1) for a, b in zip(bounds, bounds[1:])]
        return [sha256(line[line != 0][:-1].tobytes()).hexdigest() if len(line) else "" for line in lines]

    def linked(self, largest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(document, a, b, links) for all links, pairs of small groups one by one."""
        first, large = _firsts(self.sizes[1]), self.sizes[0] * self.sizes[1] > largest
        times = np.where(large, 0, self.sizes[1])[self.group[0]]
        a = np.repeat(np.arange(len(times)), times)
        b = first[self.group[0]][a] + np.arange(len(a)) - np.repeat(_firsts(times), times)
        yield self.doc[self.group[0][a]], self.ids[0][a], self.ids[1][b], np.ones(len(a), np.int64)
        for g in np.flatnonzero(large):
            (a, of_a), (b, of_b) = (np.unique(ids[slice(*np.searchsorted(group, [g, g + 1]))], return_counts=True) for ids, group in zip(self.ids, self.group))
            yield np.full(len(a) * len(b), self.doc[g]), np.repeat(a, len(b)), np.tile(b, len(a)), np.outer(of_a, of_b).reshape(-1)


def pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length as one compressed run, bytes of equal weight beside each other."""
    whole = np.stack(columns).astype("<i8")
    return zstandard.ZstdCompressor(level=1).compress(whole.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes())


def unpack(run: bytes, columns: int) -> np.ndarray:
    whole = np.frombuffer(zstandard.ZstdDecompressor().decompress(run), np.uint8)
    return whole.reshape(columns, 8, -1).transpose(0, 2, 1).copy().view("<i8")[:, :, 0]


def _pairs(run: bytes, columns: int) -> np.ndarray:
    """A run whose first column holds steps between keys, with the keys themselves."""
    out = unpack(run, columns)
    out[0] = np.cumsum(out[0])
    return out


def merged(runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs of rising (keys, counts) into one, adding up the counts of equal keys. The heap
    holds the key up to which each run can be taken next."""
    heap = [(int(run[0][min(BLOCK, len(run[0])) - 1]), i) for i, run in enumerate(runs) if len(run[0])]
    heapify(heap)
    at, out = [0] * len(runs), [np.zeros((2, 0), np.int64)]
    while heap:
        upto, least = heap[0]
        taken = []
        for i, run in enumerate(runs):
            stop = at[i] + int(np.searchsorted(run[0][at[i] : at[i] + BLOCK], upto, "right"))
            taken.append(run[:, at[i] : stop])
            at[i] = stop
        keys, counts = np.concatenate(taken, axis=1)
        if len(keys):
            order = np.argsort(keys, kind="stable")
            keys, counts = keys[order], counts[order]
            starts = np.flatnonzero(np.diff(keys, prepend=-1))
            out.append(np.stack([keys[starts], np.add.reduceat(counts, starts)]))
        if at[least] < len(runs[least][0]):
            heapreplace(heap, (int(runs[least][0][min(at[least] + BLOCK, len(runs[least][0])) - 1]), least))
        else:
            heappop(heap)
    keys, counts = np.concatenate(out, axis=1)
    return keys, counts


def _runs(chunk: int, chunk_docs: int, in_radix: int, records: np.ndarray, weights: np.ndarray) -> list[dict]:
    """A run for each radix from a chunk's records (pair and document as one number) and their links."""
    if (weights == 1).all():
        records, links = np.unique(records, return_counts=True)
    else:
        records, order = np.unique(records, return_inverse=True)
        links = np.zeros(len(records), np.int64)
        np.add.at(links, order, weights)
    keys, at = np.divmod(records, chunk_docs)
    bounds = np.searchsorted(keys, np.arange(RADIXES + 1) * in_radix).tolist()
    rows = []
    for radix, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if a < b:
            starts = np.flatnonzero(np.diff(keys[a:b], prepend=-1))
            pairs = pack(np.diff(keys[a:b][starts], prepend=0), np.diff(starts, append=b - a))
            rows.append({"chunk": chunk, "radix": radix, "pairs": pairs, "docs": pack(at[a:b], links[a:b])})
    return rows


def _chunks(docs: DataFrame, ranks: dict[bytes, int], model: bytes, limits: Limits) -> DataFrame:
    """Runs and documents of all chunks of rows (id, text).

    A run has a ``radix``, ``pairs`` (steps between keys, and how many documents have each) and
    ``docs`` (a document's place in the chunk, and its links). A document has a place ``at``.
    """
    files = docs.sparkSession.sparkContext.broadcast((ranks, model))
    key = sha256(model + json.dumps(list(ranks.values())).encode()).digest()
    kind = docs.schema["id"].dataType.simpleString()
    counts = ["n_a", "n_b", "n_groups", "n_links"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(key, files)
        of_a, of_b = map(len, aligner.tokens)
        per_radix = -(-of_a // RADIXES)
        chunk, size, links, held, schema = TaskContext.get().partitionId() << 32, 0, 0, [], None
        for batch in chain(common.parts(batches, min(limits.docs, common.ROWS_AT_A_TIME)), [None]):
            if size and (batch is None or size + batch.num_rows > limits.docs or links > limits.links):
                rows = _runs(chunk, limits.docs, per_radix * of_b, *map(np.concatenate, zip(*held)))
                yield pa.RecordBatch.from_pylist(rows, schema)
                chunk, size, links, held = chunk + 1, 0, 0, []
            if batch is None or not batch.num_rows:
                continue
            fields = [("chunk", pa.int64()), ("radix", pa.int32()), ("pairs", pa.binary()), ("docs", pa.binary()), ("at", pa.int32())]
            schema = pa.schema([*fields, batch.schema.field("id"), *((c, pa.int64()) for c in counts), ("groups_sha256", pa.string())])
            groups = Groups(aligner, common.texts(batch, "text"))
            for doc, a, b, times in groups.linked(limits.group):
                # Ids of a radix follow each other, so a chunk is sorted once for all its runs.
                held.append((((a % RADIXES * per_radix + a // RADIXES) * of_b + b) * limits.docs + doc + size, times))
            rows = zip(batch.column("id").to_pylist(), *(n.tolist() for n in (*groups.counts, groups.groups, groups.links)), groups.digests())
            yield pa.RecordBatch.from_pylist([dict(zip(["id", *counts, "groups_sha256"], r), chunk=chunk, at=size + i) for i, r in enumerate(rows)], schema)
            size, links = size + batch.num_rows, links + int(groups.links.sum())

    return docs.select("id", "text").mapInArrow(run, f"chunk long, radix int, pairs binary, docs binary, at int, id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string")


def _totals(runs: DataFrame, chunks: int, fan_in: int, of_b: int) -> DataFrame:
    """(radix, totals): for each radix its pairs in order, with the documents that have each and
    whether no other pair of the first id has more. Merges many runs in several rounds."""

    def merge(group: pa.Table) -> pa.Table:
        keys, counts = merged([_pairs(run, 2) for run in group.column("pairs").to_pylist()])
        return group.select(["chunk", "radix"]).slice(0, 1).append_column("pairs", pa.array([pack(np.diff(keys, prepend=0), counts)], pa.binary()))

    def finish(group: pa.Table) -> pa.Table:
        keys, counts = merged([_pairs(run, 2) for run in group.column("pairs").to_pylist()])
        starts = np.flatnonzero(np.diff(keys // of_b, prepend=-1))
        most = np.repeat(np.maximum.reduceat(counts, starts), np.diff(starts, append=len(keys)))
        return pa.table({"radix": group.column("radix").slice(0, 1), "totals": pa.array([pack(np.diff(keys, prepend=0), counts, counts == most)], pa.binary())})

    runs = runs.select("chunk", "radix", "pairs")
    while chunks > fan_in:
        chunks = -(-chunks // fan_in)
        runs = runs.withColumn("chunk", F.pmod(F.xxhash64("chunk"), F.lit(chunks)))
        runs = runs.groupBy("radix", "chunk").applyInArrow(merge, "chunk long, radix int, pairs binary")
    return runs.groupBy("radix").applyInArrow(finish, "radix int, totals binary")


def _returned(runs: DataFrame, totals: DataFrame, parts: int) -> DataFrame:
    """(chunk, found): what each run adds to its documents, as best links and sums of counts."""
    groups = F.lit(parts)
    runs = runs.select("radix", F.pmod(F.xxhash64("chunk"), groups).alias("part"), "chunk", "pairs", "docs")
    totals = totals.select("radix", F.explode(F.sequence(F.lit(0).cast("long"), groups.cast("long") - 1)).alias("part"), "totals")

    def look_up(own: pa.Table, all_pairs: pa.Table) -> pa.Table:
        known, counts, best = _pairs(all_pairs.column("totals")[0].as_py(), 3)
        found = []
        for pairs, docs in zip(own.column("pairs"), own.column("docs")):
            keys, times = _pairs(pairs.as_py(), 2)
            of = np.repeat(np.searchsorted(known, keys), times)
            at, links = unpack(docs.as_py(), 2)
            sums = np.zeros((2, int(at.max()) + 1), np.int64)
            np.add.at(sums[0], at, links * best[of])
            np.add.at(sums[1], at, links * counts[of])
            found.append(pack(*sums))
        return pa.table({"chunk": own.column("chunk"), "found": pa.array(found, pa.binary())})

    return runs.groupBy("radix", "part").cogroup(totals.groupBy("radix", "part")).applyInArrow(look_up, "chunk long, found binary")


def align(docs: DataFrame, ranks: dict[bytes, int], model: bytes, limits: Limits = Limits()) -> DataFrame:
    """Align two tokenizers over rows (id, text): a byte-level vocabulary and a piece model.

    Gives (id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for each row. A link is
    a pair of tokens in one group, and its count the number of rows with such a link. ``n_best``
    counts a row's links to the most usual partner of their first id, ties included, and
    ``count_sum`` adds up the counts of all its links.

    Null and empty texts, and those that a tokenizer does not keep whole, have no tokens: zeros and
    an empty digest. Repeated rows count each and give repeated results.
    """
    stored = workspace.stored(_chunks(docs, ranks, model, limits), "alignment")
    runs, rows = stored.filter("radix is not null"), stored.filter("radix is null").drop("radix", "pairs", "docs")
    chunks = max(1, runs.select("chunk").distinct().count())
    of_b = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    found = _returned(runs, _totals(runs, chunks, limits.fan_in, of_b), -(-chunks // limits.fan_in))

    def total(own: pa.Table, parts: pa.Table) -> pa.Table:
        sums = np.zeros((2, limits.docs), np.int64)
        for part in parts.column("found"):
            part = unpack(part.as_py(), 2)
            sums[:, : part.shape[1]] += part
        best, counts = sums[:, own.column("at").to_numpy()]
        own = own.append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(counts))
        return own.select(["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return rows.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(total, schema)


def token_alignment(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Each document's alignment between the byte-level and the piece vocabulary of a folder."""
    with open(os.path.join(tokenizer_dir, FILE_B), "rb") as file:
        model = file.read()
    rows = docs.select(F.col("doc_id").alias("id"), "text")
    return align(rows, read_byte_level(os.path.join(tokenizer_dir, FILE_A)), model).withColumnRenamed("id", "doc_id")


def token_alignment_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align over all documents with the tokenizer folder (the environment variable TOKENIZER_DIR unless given)."""
    return token_alignment(common.documents(spark, data_dir), tokenizer_dir or os.environ["TOKENIZER_DIR"])
