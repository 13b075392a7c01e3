"""Byte-level BPE: encode texts to token ids, and decode ids back to bytes.

Texts are cut into pieces (words, numbers, symbols, white space) without a regular expression.
Every code point has a class; every class is a function from the scanner's state before the
character to its state after it. Such functions compose associatively, and the compositions of
the few classes form a small closed set, so a parallel prefix scan over table look-ups gives the
state at every character of many texts at once. Each piece is then merged pair by pair, lowest
rank first, and the merges of pieces seen before come from a cache.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse.llm import common

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: Pieces whose merges one task remembers.
CACHED_PIECES = 800_000

#: Bytes up to which looking through all pairs beats keeping them in a heap.
SHORT_PIECE = 64

_NO_RANK = 1 << 40

# What a character can be to the scanner. The first five are classes of code points.
LETTER, NUMBER, SYMBOL, SPACE, OTHER_SPACE = range(5)
# An apostrophe that can start 's 't 'm 'd, or 're 've 'll.
SHORT_ENDING, LONG_ENDING = 5, 6
# White space before more white space or the end, or alone before a visible character.
SPACE_RUN, LONE_SPACE = 7, 8
TEXT_END = 9

# The scanner's states: what the character before belongs to.
IN_WORD, IN_NUMBER, IN_SYMBOLS, AFTER_SPACE, IN_SPACES, CLEAR, ONE_MORE, TWO_MORE = range(8)
_GOES_ON = {
    LETTER: {IN_WORD, AFTER_SPACE, ONE_MORE, TWO_MORE},
    NUMBER: {IN_NUMBER, AFTER_SPACE},
    SYMBOL: {IN_SYMBOLS, AFTER_SPACE},
    SHORT_ENDING: {IN_SYMBOLS, AFTER_SPACE},
    LONG_ENDING: {IN_SYMBOLS, AFTER_SPACE},
    SPACE_RUN: {IN_SPACES},
}


def _next_state(state: int, kind: int) -> int:
    if kind == LETTER:
        return {TWO_MORE: ONE_MORE, ONE_MORE: CLEAR}.get(state, IN_WORD)
    if kind in (SHORT_ENDING, LONG_ENDING) and state not in _GOES_ON[kind]:
        return ONE_MORE if kind == SHORT_ENDING else TWO_MORE
    return {NUMBER: IN_NUMBER, SPACE: AFTER_SPACE, SPACE_RUN: IN_SPACES, LONE_SPACE: CLEAR, TEXT_END: CLEAR}.get(kind, IN_SYMBOLS)


@cache
def _scanner() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """Function id by kind, composition table, state by function and state before, whether a
    piece starts by state and kind, and the id of the identity."""
    basic = [tuple(_next_state(s, k) for s in range(8)) for k in range(10)]
    known = {tuple(range(8)): 0}
    queue = list(known)
    for f in queue:
        for g in basic:
            if (h := tuple(g[s] for s in f)) not in known:
                known[h] = len(known)
                queue.append(h)
    then = np.array([[known[tuple(g[s] for s in f)] for g in queue] for f in queue], dtype=np.uint16)
    starts = np.array([[s not in _GOES_ON.get(k, ()) for k in range(10)] for s in range(8)])
    return np.array([known[f] for f in basic], np.uint16), then, np.array(queue, np.uint8), starts, 0


@cache
def _classes() -> np.ndarray:
    """The class of every code point, as the tokenizer library's tables of Unicode have it: those of
    Python are older or newer from one version to the next, and would cut rare scripts otherwise."""
    every = "".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    single_bytes = {bytes([b]): b for b in range(256)}
    out = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    for kind, name in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (OTHER_SPACE, r"\s")):
        # An encoding that knows only such characters keeps them and drops the rest.
        found = bytes(tiktoken.Encoding(name, pat_str=name, mergeable_ranks=single_bytes, special_tokens={}).encode_ordinary(every))
        out[np.frombuffer(found.decode().encode("utf-32-le"), np.uint32)] = kind
    out[0x20] = SPACE
    return out


def _composed(functions: np.ndarray, block: int = 64) -> np.ndarray:
    """For each place, the composition of all functions up to it."""
    _, then, _, _, identity = _scanner()
    n = len(functions)
    if n <= 1:
        return functions
    rows = -(-n // block)
    grid = np.full(rows * block, identity, functions.dtype)
    grid[:n] = functions
    grid = grid.reshape(rows, block).T.copy()  # one step handles the same place of all blocks
    for i in range(1, block):
        grid[i] = then[grid[i - 1], grid[i]]
    if rows > 1:
        before = np.concatenate([[identity], _composed(grid[-1])[:-1]])
        grid = then[before[None, :], grid]
    return grid.T.reshape(-1)[:n]


def piece_starts(joined: str, ends: np.ndarray) -> np.ndarray:
    """Offsets at which pieces start in texts joined by one separator character each; ``ends``
    holds the separators' offsets. Each separator counts as a piece."""
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kinds = _classes()[codes]
    kinds[ends] = TEXT_END
    visible_next = np.append(kinds[1:] < SPACE, False)
    kinds = np.where((kinds == SPACE) & ~visible_next, SPACE_RUN, kinds)
    kinds = np.where(kinds == OTHER_SPACE, np.where(visible_next, LONE_SPACE, SPACE_RUN), kinds)
    for at in np.flatnonzero(codes == ord("'")).tolist():
        if at in ends:
            continue
        if joined[at + 1 : at + 2] in ("s", "t", "m", "d"):
            kinds[at] = SHORT_ENDING
        elif joined[at + 1 : at + 3] in ("re", "ve", "ll"):
            kinds[at] = LONG_ENDING
    by_kind, _, states, starts, _ = _scanner()
    after = states[_composed(by_kind[kinds]), CLEAR]
    return np.flatnonzero(starts[np.concatenate([[CLEAR], after[:-1]]), kinds])


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: join the adjacent pair of lowest rank, leftmost first, until no
    pair is in the vocabulary."""
    if piece in ranks:
        return [ranks[piece]]
    return _merge_short(piece, ranks) if len(piece) <= SHORT_PIECE else _merge_long(piece, ranks)


def _merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    rank = ranks.get
    cuts = list(range(len(piece) + 1))
    pairs = [rank(piece[i : i + 2], _NO_RANK) for i in range(len(piece) - 1)]
    while pairs and (lowest := min(pairs)) != _NO_RANK:
        i = pairs.index(lowest)
        del cuts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = rank(piece[cuts[i] : cuts[i + 2]], _NO_RANK)
        if i:
            pairs[i - 1] = rank(piece[cuts[i - 1] : cuts[i + 1]], _NO_RANK)
    return [ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same in n log n steps."""
    n = len(piece)
    stop, left = list(range(1, n + 1)), list(range(-1, n))  # of the token that starts at each place
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapify(heap)
    while heap:
        _, i, end = heappop(heap)
        middle = stop[i]
        if not 0 < middle < n or stop[middle] != end:
            continue  # one of the two has been joined since
        stop[i], stop[middle] = end, 0
        if end < n:
            left[end] = i
            if (r := ranks.get(piece[i : stop[end]])) is not None:
                heappush(heap, (r, i, stop[end]))
        if i and (r := ranks.get(piece[left[i] : end])) is not None:
            heappush(heap, (r, left[i], end))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i : stop[i]]])
        i = stop[i]
    return out


class Pieces(dict):
    """Token ids of pieces as little-endian 32-bit numbers, merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = np.array(merge(piece.encode(), self.ranks), "<u4").tobytes()
        if len(piece) < 100:
            self[piece] = ids
        return ids


def encode_texts(texts: list[str], pieces: Pieces) -> list[bytes]:
    """Token ids of each text as little-endian 32-bit numbers."""
    joined = "\n".join(texts) + "\n"
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    starts = piece_starts(joined, ends)
    bounds = np.append(starts, len(joined)).tolist()
    ids = list(map(pieces.__getitem__, map(joined.__getitem__, map(slice, bounds, bounds[1:]))))
    first = np.searchsorted(starts, np.concatenate([[0], ends[:-1] + 1])).tolist()
    last = np.searchsorted(starts, ends).tolist()
    return [b"".join(ids[a:b]) for a, b in zip(first, last)]


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """The bytes of all tokens in one array, found by offset."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def offsets(self, ids: bytes) -> bytes:
        """Where each token starts in the encoded text, in bytes."""
        sizes = self.sizes[np.frombuffer(ids, "<u4")]
        return (np.cumsum(sizes) - sizes).astype("<u4").tobytes()

    def decode(self, ids: bytes, offsets: bytes) -> bytes:
        tokens = np.frombuffer(ids, "<u4")
        if not len(tokens):
            return b""
        moved = np.repeat(self.starts[tokens] - np.frombuffer(offsets, "<u4"), self.sizes[tokens])
        return self.bytes[moved + np.arange(len(moved))].tobytes()


_coders: dict[bytes, tuple[Pieces, Vocabulary]] = {}


def _coder(key: bytes, ranks: Broadcast) -> tuple[Pieces, Vocabulary]:
    """A worker process keeps the merges it has found from one task to the next."""
    if key not in _coders:
        _coders.clear()
        _coders[key] = Pieces(ranks.value), Vocabulary(ranks.value)
    return _coders[key]


def _shared(docs: DataFrame, ranks: dict[bytes, int]) -> tuple[bytes, Broadcast]:
    return sha256(b"\n".join(sorted(ranks, key=ranks.__getitem__))).digest(), docs.sparkSession.sparkContext.broadcast(ranks)


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text: the id column, ``n_tokens``, ``ids`` (little-endian 32-bit numbers) and
    ``offsets`` (the byte at which each token starts, in the same form).

    A null text counts as empty and has no tokens. Repeated rows give repeated results; rows with
    a null id keep it. Other input columns are not read.
    """
    shared = _shared(docs, ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, vocabulary = _coder(*shared)
        for batch in common.parts(batches):
            ids = encode_texts(common.texts(batch, "text"), pieces)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(map(vocabulary.offsets, ids), pa.binary())],
                names=[id_col, "n_tokens", "ids", "offsets"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_tokens long, ids binary, offsets binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Replace ``ids`` and ``offsets`` of encoded texts by their bytes, ``decoded``; other columns stay."""
    shared = _shared(encoded, ranks)
    kept = [c for c in encoded.columns if c not in ("ids", "offsets", "decoded")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, vocabulary = _coder(*shared)
        for batch in common.parts(batches):
            out = map(vocabulary.decode, batch.column("ids").to_pylist(), batch.column("offsets").to_pylist())
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(out, pa.binary())], names=[*kept, "decoded"])

    schema = encoded.select(*kept, F.lit(b"").alias("decoded")).schema
    return encoded.select(*kept, "ids", "offsets").mapInArrow(run, schema)


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and of the bytes they
    decode to, for checking a tokenized corpus against its texts."""
    encoded = encode(docs, ranks).withColumn("ids_sha256", F.sha2("ids", 256))
    return decode(encoded, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def token_digests_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents with the multilingual vocabulary in the tokenizer folder
    (the environment variable TOKENIZER_DIR unless given)."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return token_digests(common.documents(spark, data_dir), ranks)
