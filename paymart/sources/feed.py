"""The landed payments feed: its order, its columns under staging names, and the CSV reader.

A landed feed is a table of strings, one row per record of a source file, with
``source_file`` and ``feed_line`` (1-based record number, the header is record 1)
giving the source order. Any other column may be absent: mapped columns that are
missing read as NULL, and unknown columns are carried only into the raw payload.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from paymart.sources.columns import FIELDS

SOURCE_FILE = "source_file"
FEED_LINE = "feed_line"
FEED_ORDER = [SOURCE_FILE, FEED_LINE]


def raw(feed: DataFrame, name: str) -> Column:
    """A feed column, or a typed NULL when the feed lacks it."""
    if name in feed.columns:
        return F.col(name)
    return F.lit(None).cast("string")


def column_mapping(feed: DataFrame) -> DataFrame:
    """The 58 feed columns staging uses, under staging names, values unchanged.

    Source order columns are kept in front. Mapped columns the feed lacks are NULL.
    """
    mapped = [raw(feed, f.feed).alias(f.name) for f in FIELDS]
    order = [F.col(c) for c in FEED_ORDER if c in feed.columns]
    return feed.select(*order, *mapped)


# A line ends within quotes: whole fields, then a quoted one that isn't closed. A quote only
# opens a field at its start, and two quotes within quotes stand for one.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
ENDS_OPEN = rf'\A(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+{_QUOTED}\z'


def _with_states(rows: DataFrame, order: WindowSpec) -> DataFrame:
    """Add ``_after_closed`` and ``_after_open``: whether quotes are open after a row, by how they were before the first.

    Each row has ``_closed`` and ``_open``: whether quotes are open after it if they were closed or
    open before it. A row where both agree settles the state; others keep or turn it.
    """
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    turns = F.count_if(F.col("_closed") & ~F.col("_open")).over(running) % 2 == 1
    settles = F.when(F.col("_closed") == F.col("_open"), F.col("_closed") != F.col("_turned"))
    known = rows.withColumn("_turned", turns).withColumn("_settled", F.last(settles, ignorenulls=True).over(running))
    after = lambda first: F.coalesce("_settled", F.lit(first)) != F.col("_turned")
    return known.select("*", after(False).alias("_after_closed"), after(True).alias("_after_open")).drop("_turned", "_settled")


_SPLITS = "source_file string, _split long, _closed boolean, _open boolean, _records_closed long, _records_open long"
_LINES = "source_file string, feed_line long, _split long, _place long, _text string, _shared boolean"


def _by_split(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterator[pa.RecordBatch]]:
    """The lines that one task reads, in order, split by split and in pieces no longer than a batch."""

    def pieces():
        for batch in batches:
            files, starts = batch[SOURCE_FILE], batch["_split"]
            ends = pc.or_(pc.not_equal(files[1:], files[:-1]), pc.not_equal(starts[1:], starts[:-1]))
            cuts = [0, *(np.flatnonzero(ends) + 1).tolist(), batch.num_rows]
            for first, end in zip(cuts, cuts[1:]):
                if first < end:
                    yield (files[first].as_py(), starts[first].as_py()), batch.slice(first, end - first)

    for _, own in groupby(pieces(), key=itemgetter(0)):
        yield (piece for _, piece in own)


def _quotes(piece: pa.RecordBatch, first: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each line begins and ends within quotes, and whether a record begins with it.

    ``first`` tells whether quotes are open before the first line; for the rest see ``_with_states``.
    """
    closed, opened, blank = (piece[c].to_numpy(zero_copy_only=False) for c in ("_closed", "_open", "_blank"))
    turned = np.logical_xor.accumulate(closed & ~opened)
    settled = np.maximum.accumulate(np.where(closed == opened, np.arange(len(closed)), -1))
    after = np.where(settled < 0, first, (closed ^ turned)[settled]) ^ turned
    within = np.concatenate([[first], after[:-1]])
    return within, after, ~within & ~blank


def _split_effects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each split: its effect on the quotes, and how many records begin in it."""
    for pieces in _by_split(batches):
        states, records = [False, True], [0, 0]
        for piece in pieces:
            for i, state in enumerate(states):
                _, after, begins = _quotes(piece, state)
                states[i], records[i] = bool(after[-1]), records[i] + int(begins.sum())
        row = [piece[SOURCE_FILE][0].as_py(), piece["_split"][0].as_py(), *states, *records]
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], [c.split()[0] for c in _SPLITS.split(", ")])


def _numbered_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of records, with the record's number and whether it has several lines."""
    for pieces in _by_split(batches):
        state = None
        for piece in pieces:
            if state is None:
                state, records, place = piece["_entered_open"][0].as_py(), piece["_earlier"][0].as_py(), 0
            within, after, begins = _quotes(piece, state)
            numbers, places = records + np.cumsum(begins), place + np.arange(len(begins))
            columns = [piece[SOURCE_FILE], pa.array(numbers), piece["_split"], pa.array(places), piece["_text"], pa.array(within | after)]
            lines = pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _LINES.split(", ")])
            yield lines.filter(pa.array(within | begins))
            state, records, place = bool(after[-1]), int(numbers[-1]), place + len(begins)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text: source_file, feed_line (from 1) and record.

    Quoted fields may hold line breaks, yet a file is read in splits by many tasks. Each line
    tells how it changes the state of the quotes. A first reading follows the quotes through every
    split; running over the splits of a file, this tells how each of them begins, so that a second
    reading can number its records. Texts stay where they are read: only records of several lines
    are put together by a shuffle. Empty lines between records don't count.
    """
    texts = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.col("_metadata.file_block_start").alias("_split"),
        F.when(F.col("_metadata.file_block_start") == 0, F.regexp_replace("value", "\\A\ufeff", "")).otherwise(F.col("value")).alias("_text"),
    )
    quoted = F.col("_text").contains('"')
    lines = texts.select(
        "*",
        (quoted & F.col("_text").rlike(ENDS_OPEN)).alias("_closed"),
        (~quoted | F.concat(F.lit('"'), "_text").rlike(ENDS_OPEN)).alias("_open"),
        F.col("_text").isin("", "\r").alias("_blank"),
    )
    split = [SOURCE_FILE, "_split"]
    by_file = Window.partitionBy(SOURCE_FILE).orderBy("_split")
    splits = _with_states(lines.drop("_text").mapInArrow(_split_effects, _SPLITS), by_file)
    splits = splits.withColumn("_entered_open", F.lag("_after_closed", 1, False).over(by_file))
    records = F.when(F.col("_entered_open"), F.col("_records_open")).otherwise(F.col("_records_closed"))
    earlier = F.sum("_records").over(by_file.rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.withColumn("_records", records).select(*split, "_entered_open", F.coalesce(earlier, F.lit(0)).alias("_earlier"))

    # One row for each split is small; a broadcast leaves the lines in the order they are read.
    placed = lines.join(F.broadcast(splits), split).mapInArrow(_numbered_lines, _LINES)
    whole = placed.where(~F.col("_shared")).select(SOURCE_FILE, FEED_LINE, F.col("_text").alias("record"))
    parts = F.sort_array(F.collect_list(F.struct("_split", "_place", "_text")))
    joined = placed.where("_shared").groupBy(SOURCE_FILE, FEED_LINE).agg(
        F.array_join(F.transform(parts, lambda line: line["_text"]), "\n").alias("record")
    )
    return whole.unionByName(joined).withColumn("record", F.regexp_replace("record", "\r\\z", ""))


def read_feed_csv(spark: SparkSession, path: str, headers: Mapping[str, str] | None = None) -> DataFrame:
    """Read landed CSV files into the feed shape, every column as text.

    Headers are lower-cased. ``headers`` gives the feed column for headers that a
    publication words differently; it is compared without case. Columns of a file that are
    named like the two order columns give way to them. Quoted fields may hold commas, doubled
    quotes and line breaks, which stay as they are; short rows are padded with NULL and long rows cut. Each row gets
    ``source_file`` (the file it came from) and ``feed_line`` (its record number
    in that file, the header being record 1). Large files are read by several tasks.
    """
    options = {"escape": '"', "multiLine": "true", "mode": "PERMISSIVE"}
    found = spark.read.options(header=True, inferSchema=False, encoding="UTF-8", **options).csv(path).columns
    names = {old.lower(): new for old, new in (headers or {}).items()}
    columns = [names.get(c.lower(), c.lower()) for c in found]
    schema = ", ".join(f"c{i} string" for i in range(len(columns)))
    records = csv_records(spark, path).where(F.col(FEED_LINE) > 1)
    parsed = records.select(SOURCE_FILE, FEED_LINE, F.from_csv("record", schema, options).alias("_row"))
    kept = [F.col(f"_row.c{i}").alias(c) for i, c in enumerate(columns) if c not in FEED_ORDER]
    return parsed.select(SOURCE_FILE, FEED_LINE, *kept)
