"""Byte-level BPE: whole texts to token ids and back, by a table of byte ranks.

Texts are first cut into pre-tokens (words with their leading space, numbers, runs of
signs, contractions, white space). The usual regular expression is not used. Each
character gets a class from its code point, and a small automaton over the classes tells
where a pre-token begins. A character is then a function from states to states; functions
compose associatively, so the states of all positions come from a blocked scan with numpy,
for all texts of a batch at once.

Each distinct pre-token is merged once by ranks and cached. Every id keeps the byte offset
where it ends in its text.
"""

from __future__ import annotations

import base64
import heapq
import sys
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from paymart.llm.tables import without
from paymart.llm.tokens import PieceCache, groups

# Classes of code points, as the pattern tells them apart.
LETTER, NUMBER, SIGN, SPACE = range(4)
# Characters with Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# What a position can be to the automaton. A space is LEADING if a visible character follows,
# and so is any last white space of a run; only a blank joins the pre-token after it.
A_LETTER, A_NUMBER, A_SIGN, WHITE, LAST_BLANK, LAST_OTHER, SHORT, LONG, BORDER = range(9)
# States after a character: inside a run of one class, after a joining blank, one or two
# letters before a contraction's end, and none (the next character begins a pre-token).
IN_LETTERS, IN_NUMBERS, IN_SIGNS, IN_WHITE, BLANK, ONE_LEFT, TWO_LEFT, NONE = range(8)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a pre-token begins at the symbol."""
    if symbol == BORDER:
        return NONE, True
    if symbol in (LAST_BLANK, LAST_OTHER):
        return (BLANK if symbol == LAST_BLANK else NONE), True
    if symbol == WHITE:
        return IN_WHITE, state != IN_WHITE
    if symbol == A_LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (NONE if state == ONE_LEFT else ONE_LEFT), False
    if symbol in (SHORT, LONG) and state not in (IN_SIGNS, BLANK):
        return (ONE_LEFT if symbol == SHORT else TWO_LEFT), True
    run = {A_LETTER: IN_LETTERS, A_NUMBER: IN_NUMBERS}.get(symbol, IN_SIGNS)
    return run, state not in (run, BLANK)


@lru_cache(maxsize=1)
def automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Function number of each symbol, composition table, state after NONE, and begin flags."""
    symbols = [tuple(_step(s, x)[0] for s in range(8)) for x in range(9)]
    functions = list(dict.fromkeys([tuple(range(8)), *symbols]))
    for first in functions:  # grows while it is read: all compositions that can occur
        for then in symbols:
            both = tuple(then[s] for s in first)
            if both not in functions:
                functions.append(both)
    number = {f: i for i, f in enumerate(functions)}
    compose = [[number[tuple(b[s] for s in a)] for b in functions] for a in functions]
    begins = [[_step(s, x)[1] for x in range(9)] for s in range(8)]
    return (
        np.array([number[s] for s in symbols], np.uint8),
        np.array(compose, np.uint8),
        np.array([f[NONE] for f in functions], np.uint8),
        np.array(begins, bool),
    )


def scan(functions: np.ndarray, compose: np.ndarray, width: int = 64) -> np.ndarray:
    """Composition of all functions up to each position: blocks, then block totals, then both."""
    if len(functions) <= width:
        out = functions.copy()
        for i in range(1, len(out)):
            out[i] = compose[out[i - 1], out[i]]
        return out
    rows = -(-len(functions) // width)
    padded = np.zeros(rows * width, np.uint8)  # function 0 changes nothing
    padded[: len(functions)] = functions
    steps = np.ascontiguousarray(padded.reshape(rows, width).T)
    for i in range(1, width):
        steps[i] = compose[steps[i - 1], steps[i]]
    before = np.concatenate([[0], scan(steps[-1], compose, width)[:-1]]).astype(np.uint8)
    return compose[before[None, :], steps].T.ravel()[: len(functions)]


@lru_cache(maxsize=1)
def classes() -> np.ndarray:
    """The class of every code point, from Unicode's general categories."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(sys.maxunicode + 1)),
        np.uint8,
        sys.maxunicode + 1,
    )
    table[WHITE_SPACE] = SPACE
    return table


def pre_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All pre-tokens of the texts as byte strings, and how many each text has."""
    # One more character closes each text; it is a border of the automaton and no pre-token.
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    joined = "\n".join(texts.to_pylist()) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    closing = np.cumsum(lengths) - 1
    kind = classes()[codes]
    visible = kind != SPACE
    visible[closing] = False
    last = ~visible & np.append(visible[1:], False)
    symbol = np.where(visible, kind, WHITE).astype(np.uint8)
    symbol[last] = np.where(codes[last] == 0x20, LAST_BLANK, LAST_OTHER)
    quotes = np.flatnonzero(codes == 0x27)
    if quotes.size:
        padded = np.append(codes, np.zeros(2, np.uint32))
        one, two = padded[quotes + 1], padded[quotes + 2]
        symbol[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = one.astype(np.uint64) << np.uint64(32) | two
        long = [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]
        symbol[quotes[np.isin(pairs, np.array(long, np.uint64))]] = LONG
    symbol[closing] = BORDER
    numbers, compose, after, begins = automaton()
    states = after[scan(numbers[symbol], compose)]
    begin = begins[np.append(np.uint8(NONE), states[:-1]), symbol]
    width = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
    byte = np.cumsum(width) - width
    first = np.flatnonzero(begin)
    # A closing character is left out of the values: the offsets skip it as a piece of its own.
    is_closing = symbol[first] == BORDER
    offsets = np.append(byte[first], byte[-1] + 1).astype(np.int32)
    data = pa.py_buffer(joined.encode())
    pieces = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), data])
    counts = np.diff(np.flatnonzero(np.append(True, is_closing))) - 1
    return pieces.filter(pa.array(~is_closing)), counts


class BytePairs:
    """Ids of texts and texts of ids for one table of byte strings by rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.cache = PieceCache(lambda pieces: [self.merge(p) for p in pieces])
        self.size = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
        tokens = [b""] * len(self.size)
        for token, rank in ranks.items():
            tokens[rank], self.size[rank] = token, len(token)
        self.tokens = np.array(tokens, object)

    def merge(self, piece: bytes) -> bytes:
        """Ids of one pre-token, packed: the adjacent pair of the lowest rank is joined first."""
        ranks = self.ranks
        if (whole := ranks.get(piece)) is not None:
            return whole.to_bytes(4, "little")
        if len(piece) > LONG_PIECE:
            return self._merge_long(piece)
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [ranks.get(a + b, _NO_RANK) for a, b in zip(parts, parts[1:])]
        while pairs and (low := min(pairs)) != _NO_RANK:
            i = pairs.index(low)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], _NO_RANK)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], _NO_RANK)
        return np.array([ranks[p] for p in parts], np.uint32).tobytes()

    def _merge_long(self, piece: bytes) -> bytes:
        """The same ids for a long pre-token: a heap has the next pair, and links lead to its neighbours.

        ``ends[i]`` is where the part that begins at i ends, and ``before[i]`` where the part
        before it begins. An entry of the heap counts only if its two parts are still as they were.
        """
        ranks, size = self.ranks, len(piece)
        ends, before = list(range(1, size + 1)), list(range(-1, size))
        heap = []

        def offer(start: int) -> None:
            if start >= 0 and (middle := ends[start]) < size:
                rank = ranks.get(piece[start : ends[middle]])
                if rank is not None:
                    heapq.heappush(heap, (rank, start, middle, ends[middle]))

        for start in range(size):
            offer(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], before[end] = end, -1, start
                offer(start)
                offer(before[start])
        out, start = array("I"), 0
        while start < size:
            out.append(ranks[piece[start : ends[start]]])
            start = ends[start]
        return out.tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each text has."""
        pieces, counts = pre_tokens(texts)
        ids, lengths = self.cache.ids(pieces)
        ends = np.append(0, np.cumsum(lengths))
        return ids, np.diff(ends[np.append(0, np.cumsum(counts))])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids].tolist())


_NO_RANK = 1 << 62
# Bytes of a pre-token from which the scan for the next pair takes longer than a heap.
LONG_PIECE = 256


def read_ranks(path: str) -> bytes:
    """The contents of a rank file (base64 byte string and rank on each line), read by the driver."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def byte_pairs(ranks: bytes) -> BytePairs:
    """One coder for each rank file and Python worker, kept between tasks."""
    lines = (line.split() for line in ranks.splitlines() if line)
    return BytePairs({base64.b64decode(token): int(rank) for token, rank in lines})


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))


def encode_bytes(
    df: DataFrame, ranks: bytes, text: str = "text", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode whole texts: ``keep``, ids, and ends (the byte offset in the text after each id).

    Null and empty texts have no ids. Special tokens are ordinary text. Kept columns named
    ids or ends are left out.
    """
    kept = without(keep, ["ids", "ends"])
    own = df.select(*kept, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    made = [("ids", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32()))]
    schema = pa.schema([*to_arrow_schema(own.drop("_text").schema), *made])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(ranks)
        for batch in batches:
            for start, stop in groups(batch.column(len(kept))):
                rows = batch.slice(start, stop - start)
                ids, counts = coder.encode(rows.column(len(kept)))
                ends = np.append(0, np.cumsum(coder.size[ids]))
                first = ends[np.cumsum(counts) - counts]
                columns = [_lists(ids, counts), _lists(ends[1:] - np.repeat(first, counts), counts)]
                yield pa.RecordBatch.from_arrays([*rows.columns[: len(kept)], *columns], schema=schema)

    return own.mapInArrow(encode, from_arrow_schema(schema))


def decode_bytes(df: DataFrame, ranks: bytes, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that a row's ids stand for; null ids give none."""
    kept = without(df.columns, ["decoded"])
    own = df.select(*kept)
    schema = pa.schema([*to_arrow_schema(own.schema), ("decoded", pa.binary())])
    at = kept.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(ranks)
        for batch in batches:
            # Rows go out in small groups: their bytes would else double a full batch.
            for start in range(0, batch.num_rows, 512):
                rows = batch.slice(start, 512)
                texts = [
                    coder.decode(row.values.to_numpy()) if row.is_valid else b"" for row in rows.column(at)
                ]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())], schema=schema)

    return own.mapInArrow(decode, from_arrow_schema(schema))
