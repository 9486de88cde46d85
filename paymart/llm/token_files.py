"""Token ids as compressed files that can be read from any place: Re-Pair grammars.

Ids are written in the order of their documents, in blocks of about a million. Within a
block, frequent pairs of neighbouring symbols are replaced by new symbols again and again.
A block keeps its alphabet, the rules (two symbols each), how many ids each rule expands
to, and the short sequence that remains. With the expansion lengths, ids in the middle of
a block are decoded without expanding what stands before them.

Blocks are rows of a Parquet table, so any store that Spark reaches holds them and a lost
task leaves no half-written file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from paymart.llm.packing import with_end
from paymart.llm.tables import stored
from paymart.llm.tokens import binary_rows, chunk_encoder, groups, ragged, read_definition

BLOCK_IDS = 1 << 20
# A pair is replaced while it occurs at least so often: a rule costs two symbols and a length.
LEAST_COUNT = 8
MOST_SYMBOLS = 1 << 16


def _cell(pairs: np.ndarray) -> np.ndarray:
    """A cell of a table of 2**20 for each pair."""
    return (pairs * np.uint32(0x9E3779B1)) >> np.uint32(12)


def replace_pairs(seq: np.ndarray, first: int, since: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """One round: the sequence with its frequent pairs replaced, and the new rules.

    Rule i becomes the symbol ``first + i``. Of overlapping occurrences, every second
    stays as it is, from the left. Only pairs with a symbol from ``since`` on are looked at.
    """
    looked = np.flatnonzero((seq[:-1] >= since) | (seq[1:] >= since))
    pairs = seq[looked].astype(np.uint32) << np.uint32(16) | seq[looked + 1]
    ordered = np.sort(pairs)
    borders = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))
    counts = np.diff(borders)
    # The most frequent pairs first, and only those near the top: rarer ones may vanish meanwhile.
    often = np.flatnonzero(counts >= max(LEAST_COUNT, int(counts.max(initial=0)) // 64))
    often = often[np.argsort(counts[often], kind="stable")][first - MOST_SYMBOLS :]
    rules = ordered[borders[often]]
    # Rules find their pairs through a table; where two share a cell, the more frequent one stays.
    table = np.full(1 << 20, -1, np.int32)
    table[_cell(rules)] = np.arange(len(rules))
    rules = rules[table[_cell(rules)] == np.arange(len(rules))]
    if not len(rules):
        return seq, rules
    table[_cell(rules)] = np.arange(len(rules))
    place = table[_cell(pairs)]
    found = (place >= 0) & (rules[place] == pairs)
    at = looked[found]
    # Neighbouring finds overlap; every second of a run is taken.
    run = np.concatenate([[True], np.diff(at) > 1]) if len(at) else np.zeros(0, bool)
    index = np.arange(len(at))
    taken = at[(index - np.maximum.accumulate(np.where(run, index, 0))) % 2 == 0]
    out = seq.copy()
    out[taken] = first + table[_cell(seq[taken].astype(np.uint32) << np.uint32(16) | seq[taken + 1])]
    stay = np.ones(len(seq), bool)
    stay[taken + 1] = False
    return out[stay], rules


def alphabet_of(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids, ascending, and the place of each id among them."""
    if ids.max(initial=0) >= 1 << 22:
        return np.unique(ids, return_inverse=True)
    present = np.bincount(ids) > 0
    return np.flatnonzero(present).astype(np.uint32), (np.cumsum(present) - 1)[ids]


def compress(ids: np.ndarray) -> dict[str, np.ndarray]:
    """The grammar of one block of ids: alphabet, rules (pairs), lengths, sequence.

    Rounds go on until no pair occurs ``LEAST_COUNT`` times or symbols run out.
    With 65,536 distinct ids or more, the block keeps them plain, without rules.
    """
    alphabet, seq = alphabet_of(ids)
    none = np.zeros(0, np.uint32)
    if len(alphabet) >= MOST_SYMBOLS:
        return {"alphabet": none, "rules": none, "lengths": none, "sequence": ids}
    seq, rules, lengths = seq.astype(np.uint16), [none], np.ones(len(alphabet), np.uint32)
    since = 0
    while len(seq) >= 2 and len(lengths) < MOST_SYMBOLS:
        before, first = len(seq), len(lengths)
        seq, new = replace_pairs(seq, first, since)
        if not len(new) and not since:
            break
        rules.append(new)
        lengths = np.concatenate([lengths, lengths[new >> 16] + lengths[new & 0xFFFF]])
        # Late rounds only find pairs of new symbols; one over all pairs comes last.
        since = first if len(new) and before - len(seq) < before // 50 else 0
    rules = np.concatenate(rules)
    return {"alphabet": alphabet, "rules": rules, "lengths": lengths[len(alphabet) :], "sequence": seq}


def expand(block: dict[str, np.ndarray], start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids ``start`` to ``stop`` of a block; only symbols that reach into that range are expanded."""
    seq, base = block["sequence"], len(block["alphabet"])
    if not base:
        return seq[start:stop]
    lengths = np.concatenate([np.ones(base, np.int64), block["lengths"]])
    ends = np.cumsum(lengths[seq])
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    before = int(ends[low - 1]) if low else 0
    used, seq = np.unique(seq[low:high], return_inverse=True)
    # Each symbol is expanded once, then copied to its places.
    flat = used
    while (deep := flat >= base).any():
        at = np.cumsum(1 + deep) - 1 - deep
        out = np.empty(len(flat) + int(deep.sum()), np.uint16)
        out[at] = flat
        rule = block["rules"][flat[deep] - base]
        out[at[deep]], out[at[deep] + 1] = rule >> 16, rule & 0xFFFF
        flat = out
    own = lengths[used]
    ids = block["alphabet"][flat][ragged((np.cumsum(own) - own)[seq], own[seq])]
    return ids[start - before : stop - before]


BLOCK = {"alphabet": "<u4", "rules": "<u4", "lengths": "<u4", "sequence": "<u2"}


def to_row(grammar: dict[str, np.ndarray]) -> dict:
    kind = "<u4" if not len(grammar["alphabet"]) else "<u2"
    return {k: grammar[k].astype(kind if k == "sequence" else t).tobytes() for k, t in BLOCK.items()}


def from_row(row: dict) -> dict[str, np.ndarray]:
    plain = not len(row["alphabet"])
    return {k: np.frombuffer(row[k], "<u4" if plain else t) for k, t in BLOCK.items()}


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 1,
    key: str = "doc_id",
    text: str = "text",
    files: int | None = None,
    block_ids: int = BLOCK_IDS,
) -> DataFrame:
    """Write the ids of whole texts in ascending ``key`` order and return the stored blocks.

    One row per block: part and block (its place in the order), keys and counts (its
    documents and their ids), and the grammar. A document longer than ``block_ids`` has a
    block of its own. Null texts are empty; null keys come first. Rows with equal keys are
    ordered by their text, so a key with a large share of the rows still spreads over files.
    """
    definition = read_definition(tokenizer_path)
    files = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(files, "key", "tie")
        .sortWithinPartitions("key", "tie")
        .select("key", "text")
    )
    key_type = to_arrow_schema(ordered.select("key").schema).field("key").type
    schema = pa.schema(
        [("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("keys", pa.list_(key_type))]
        + [("counts", pa.list_(pa.int64()))]
        + [(k, pa.binary()) for k in BLOCK]
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block = chunk_encoder(definition), TaskContext.get().partitionId(), 0
        keys, ids, counts, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            grammar = to_row(compress(np.concatenate(ids)))
            own = {"part": part, "block": block, "n_ids": held, "keys": pa.concat_arrays(keys).to_pylist()}
            own |= {"counts": np.concatenate(counts).tolist()} | grammar
            return pa.RecordBatch.from_pylist([own], schema=schema)

        for batch in batches:
            for start, stop in groups(batch.column("text")):
                rows = batch.slice(start, stop - start)
                own, n = with_end(*encoder.encode(rows.column("text")), end_id)
                if held and held + len(own) > block_ids:
                    yield row()
                    keys, ids, counts, held, block = [], [], [], 0, block + 1
                keys.append(rows.column("key"))
                ids.append(own)
                counts.append(n)
                held += len(own)
        if held:
            yield row()

    return stored(ordered.mapInArrow(write, from_arrow_schema(schema)), "token-files")


def read_token_files(blocks: DataFrame) -> DataFrame:
    """Decode stored blocks: one row per document with key, start, n_tokens and ids.

    ``start`` counts the ids of all documents before it; ids are little-endian, 32 bits.
    """
    # One row for each block of a million ids, without its contents.
    running = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(running), F.lit(0)).alias("base"))
    placed = blocks.join(starts, ["part", "block"]).select("base", "keys", "counts", *BLOCK)
    key_type = to_arrow_schema(blocks.select("keys").schema).field("keys").type.value_type
    schema = pa.schema(
        [("key", key_type), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: batch.column(k)[i].as_py() for k in BLOCK}
                counts = batch.column("counts")[i].values.to_numpy()
                start = batch.column("base")[i].as_py() + np.cumsum(counts) - counts
                made = [batch.column("keys")[i].values, pa.array(start), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(
                    [*made, binary_rows(expand(from_row(row)), counts)], schema=schema
                )

    return placed.mapInArrow(read, from_arrow_schema(schema))
