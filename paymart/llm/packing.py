"""Pack token streams into training sequences of a fixed length: concatenate and cut.

All documents form one long stream of ids, each closed by an end id, which is cut every
``length`` ids. Only the last sequence can have padding. The stream is never gathered:

1. Every task tokenizes its documents and notes, for each, the ids before it in the task.
2. One total for each task gives, as a running sum, the ids before the task. Both numbers
   add up to a document's place in the stream.
3. Every document is cut where the windows end. A document that crosses a border leaves
   one record on either side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from paymart.llm.tables import stored, without
from paymart.llm.tokens import binary_rows, chunk_encoder, groups, ragged, read_definition

STREAM = pa.schema(
    [("ids", pa.binary()), ("n_ids", pa.int64()), ("part", pa.int32()), ("before", pa.int64())]
)
PIECES = pa.schema(
    [
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each row's own."""
    return np.insert(ids, np.cumsum(counts), end_id).astype(np.uint32), counts + 1


def token_stream(
    docs: DataFrame, definition: str, end_id: int, text: str = "text", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Token ids of whole texts: ``keep`` and ids (little-endian, 32 bits), n_ids, part, before.

    ``part`` numbers the task that made a row and ``before`` counts the ids of the rows
    before it in that task, so store the result before it is used twice. A null text is
    empty and has the end id alone. Kept columns named like a made one are left out.
    """
    kept = without(keep, STREAM.names)
    own = docs.select(*kept, F.col(text).alias("_text"))
    schema = pa.schema([*to_arrow_schema(own.drop("_text").schema), *STREAM])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = chunk_encoder(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            for start, stop in groups(batch.column(batch.num_columns - 1)):
                rows = batch.slice(start, stop - start)
                ids, counts = with_end(*encoder.encode(rows.column(rows.num_columns - 1)), end_id)
                ends = before + np.cumsum(counts)
                made = [binary_rows(ids, counts), counts, np.full(len(counts), part, np.int32), ends - counts]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:-1], *(pa.array(c) for c in made)], schema=schema
                )
                before = int(ends[-1])

    return own.mapInArrow(encode, from_arrow_schema(schema))


def cut_stream(stream: DataFrame, length: int = 1024) -> DataFrame:
    """Cut a stored ``token_stream`` into windows of ``length`` ids, one row per piece.

    Beside the kept columns: start (the document's ids before the piece), length,
    doc_tokens (the document's ids), sequence_id, offset (place in the sequence) and ids.
    """
    # One row for each task that wrote the stream: small enough for one window and a broadcast.
    running = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = stream.groupBy("part").agg(F.sum("n_ids").alias("_total"))
    bases = totals.select("part", F.coalesce(F.sum("_total").over(running), F.lit(0)).alias("_base"))
    kept = without(stream.columns, [*STREAM.names, *PIECES.names])
    placed = stream.join(F.broadcast(bases), "part").select(
        *kept, "ids", (F.col("_base") + F.col("before")).alias("_place")
    )
    schema = pa.schema([*to_arrow_schema(placed.select(*kept).schema), *PIECES])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop in groups(batch.column(len(kept))):
                rows = batch.slice(first, stop - first)
                column = rows.column(len(kept))
                place = rows.column(len(kept) + 1).to_numpy()
                ids = np.frombuffer(b"".join(column.to_pylist()), "<u4")
                counts = np.array([len(v) // 4 for v in column.to_pylist()], np.int64)
                windows = (place + counts - 1) // length - place // length + 1
                row = np.repeat(np.arange(len(counts)), windows)
                sequence = ragged(place // length, windows)
                begin = np.maximum(sequence * length, place[row])
                size = np.minimum((sequence + 1) * length, (place + counts)[row]) - begin
                made = [begin - place[row], size, counts[row], sequence, begin % length]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(c.take(pa.array(row)) for c in rows.columns[: len(kept)]),
                        *(pa.array(c) for c in made),
                        binary_rows(ids, size),
                    ],
                    schema=schema,
                )

    return placed.mapInArrow(cut, from_arrow_schema(schema))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 0,
    length: int = 1024,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize whole texts and pack them into sequences of ``length`` ids.

    Null and empty texts give one piece with the end id; an empty table gives no rows.
    Repeated rows and ids are packed as often as they occur, in no stated order.
    """
    stream = stored(token_stream(docs, read_definition(tokenizer_path), end_id, text, keep), "stream")
    return cut_stream(stream, length)
