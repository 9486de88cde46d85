"""Writing report results as CSV datasets that read back unchanged.

Money columns are written as the text of a ``DECIMAL(38, 2)``, plain two-place
decimal (``11248775.07``, ``5000.00``) instead of a double's ``1.124877507E7``.
Fields with a comma, quote or line break are quoted, quotes doubled; NULL is an
empty field. Report results are at most a few dozen rows, so each is written as
one sorted part file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_TEXT = DecimalType(38, 2)

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def money_as_text(df: DataFrame, money_columns: Sequence[str]) -> DataFrame:
    """Money columns as plain text with two decimal places.

    An amount too large for the decimal type keeps a double's own text.
    """
    text = {c: F.coalesce(F.col(c).try_cast(MONEY_TEXT).cast("string"), F.col(c).cast("string")) for c in money_columns}
    return df.select(*[text[c].alias(c) if c in text else F.col(c) for c in df.columns])


def export_csv(
    df: DataFrame,
    path: str,
    money_columns: Sequence[str] = (),
    order: Sequence[tuple[str, bool]] = (),
) -> None:
    """Write a small result as one CSV part file with a header.

    ``order`` lists (column, descending) pairs; NULLs sort last.
    """
    out = df.coalesce(1)
    if order:
        out = out.sortWithinPartitions(
            *[F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in order]
        )
    money_as_text(out, money_columns).write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported dataset back by its header, every column as text."""
    return spark.read.options(**_CSV_OPTIONS).option("multiLine", "true").csv(path)


def export_lines(spark: SparkSession, path: str) -> DataFrame:
    """The written text of an exported dataset, one row per line: line_number, line_text.

    Part files are taken in name order, then their lines in file order. The
    numbering window spans the few lines of a report result.
    """
    files = (
        spark.read.option("wholetext", "true")
        .text(f"{path}/*.csv")
        .select(
            F.col("_metadata.file_name").alias("_file"),
            F.split(F.regexp_replace("value", "\n$", ""), "\n").alias("_lines"),
        )
    )
    lines = files.select("_file", F.posexplode("_lines").alias("_pos", "line_text"))
    numbering = Window.orderBy("_file", "_pos")
    return lines.select(
        F.row_number().over(numbering).cast("int").alias("line_number"), "line_text"
    )
