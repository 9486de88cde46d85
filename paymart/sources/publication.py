"""The publication's landed CSV files, held as text with one row per file.

Files differ in header case, column order and layout, so each is read by its own header.
Records come out in the feed's shape and go through the same staging as the feed.
"""

from __future__ import annotations

import csv
import io
import json
import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paymart.operators.staging import usable
from paymart.sources.columns import FIELDS
from paymart.sources.feed import FEED_LINE, SOURCE_FILE

NEEDED_HEADERS = ["record_id", "total_amount_of_payment_usdollars"]
# The whole source record as JSON, as staging keeps it for flagged rows.
SOURCE_RECORD = "source_record"
RECORDS_AT_ONCE = 1024


def read_landed_files(files: DataFrame) -> DataFrame:
    """All records of ``files`` (file_name, content) in the feed's shape, with their headers.

    Line 1 of every file carries its ``header`` (lower-cased names; empty for an empty file)
    and no values. The other lines are records: absent fields are NULL, unknown and surplus
    ones occur in ``source_record`` or not at all, ``ragged`` marks another number of fields
    than the header has. Blank lines outside quotes are no records.
    """
    columns = {f.feed: f.header for f in FIELDS}
    schema = pa.schema(
        [(SOURCE_FILE, pa.string()), (FEED_LINE, pa.int64()), ("header", pa.list_(pa.string()))]
        + [("ragged", pa.bool_()), (SOURCE_RECORD, pa.string())]
        + [(c, pa.string()) for c in columns]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for name, content in zip(batch.column("file_name"), batch.column("content")):
                records = filter(None, csv.reader(io.StringIO(content.as_py() or "", newline="")))
                header = [h.lower() for h in next(records, [])]
                first = {SOURCE_FILE: name.as_py(), FEED_LINE: 1, "header": header}
                yield pa.RecordBatch.from_pylist([first], schema=schema)
                line = 2
                while part := list(islice(records, RECORDS_AT_ONCE)):
                    full = [r + [""] * (len(header) - len(r)) for r in part]
                    made = {
                        SOURCE_FILE: [name.as_py()] * len(part),
                        FEED_LINE: range(line, line + len(part)),
                        "header": [None] * len(part),
                        "ragged": [len(r) != len(header) for r in part],
                        SOURCE_RECORD: [json.dumps(dict(zip(header, r)), ensure_ascii=False) for r in full],
                    }
                    for column, title in columns.items():
                        at = header.index(title) if title in header else sys.maxsize
                        made[column] = [r[at] if at < len(r) else None for r in part]
                    yield pa.RecordBatch.from_pydict(made, schema=schema)
                    line += len(part)

    return files.select("file_name", "content").mapInArrow(read, from_arrow_schema(schema))


def feed_records(lines: DataFrame) -> DataFrame:
    """The records among the lines of landed files, without their headers."""
    return lines.where(F.col(FEED_LINE) > 1).drop("header", "ragged")


def check_landed_files(lines: DataFrame) -> DataFrame:
    """One row per landed file: its records, usable and ragged ones, missing columns, and if it can be loaded.

    A file without a record id or amount column has no usable record and isn't accepted.
    """
    record = F.col(FEED_LINE) > 1
    counted = lines.select(SOURCE_FILE, "header", "ragged", record.alias("record"), usable(lines).alias("usable"))
    per_file = counted.groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(
        F.count_if("record").alias("record_count"),
        F.count_if(F.col("record") & F.col("usable")).alias("usable_count"),
        F.count_if("ragged").alias("ragged_count"),
        F.max("header").alias("header"),
    )
    expected = F.array(*[F.lit(h) for h in sorted(f.header for f in FIELDS)])
    needed = F.array(*[F.lit(h) for h in NEEDED_HEADERS])
    return per_file.select(
        "file_name", "record_count", "usable_count", "ragged_count",
        F.array_except(expected, "header").alias("missing_columns"),
        (F.size(F.array_except(needed, "header")) == 0).alias("accepted"),
    )
