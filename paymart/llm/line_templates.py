"""Drop lines that repeat across documents, found as log parsers find message templates.

A line's words lead it down a tree of fixed depth: the number of words, then the first
few words. Digits count as a variable field. In a leaf, lines are compared by parts: the
words are cut into eight parts with a hash each, and a line follows the commonest line that
agrees with it in three quarters of its parts. Lines that follow the same one are a template,
so lines that differ in a name, a number or a date go together. Lines of a few words are
compared whole.

A line is dropped when an earlier document has a line of its template, or one that agrees
with it in three quarters of its parts. Such lines are found without comparing pairs: at most
two parts differ, so both lines look the same once the right two are blanked out.
Everything is built from DataFrame functions. Lines travel as hashes; only the last join
moves texts.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.tables import join_spread, stored, without

PARTS = 8
# Parts are kept as hashes of 16 bits, four to a long.
LANES, LANE_BITS = 4, 16


def _words(line: Column) -> Column:
    """The words of a line, each run of digits as one 0."""
    digits = F.when(line.rlike("[0-9\\t\\r]"), F.regexp_replace(F.regexp_replace(line, "[\\t\\r]", " "), "[0-9]+", "0"))
    return F.array_remove(F.split(F.coalesce(digits, line), " "), "")


def _packed(first: int) -> Column:
    """Hashes of four of a line's parts, from part ``first`` on, 16 bits each in one long."""
    width = F.greatest("width", F.lit(1))
    hashes = [F.hash(F.slice("words", i * F.col("width") + 1, width)) for i in range(first, first + LANES)]
    cells = [F.shiftleft(h.bitwiseAND(0xFFFF).cast("long"), LANE_BITS * i) for i, h in enumerate(hashes)]
    return reduce(Column.bitwiseOR, cells)


def _without(*parts: int) -> Column:
    """Masks for the two longs of a line that blank out some of its parts."""
    masks = [b"\xff" * 8, b"\xff" * 8]
    for part in parts:
        long, lane = divmod(part, LANES)
        masks[long] = masks[long][: 2 * lane] + b"\0\0" + masks[long][2 * lane + 2 :]
    head, tail = (F.lit(int.from_bytes(m, "little", signed=True)).cast("long") for m in masks)
    return F.struct(head.alias("head"), tail.alias("tail"))


def _views() -> Column:
    """Masks under which two lines look the same just if three quarters of their parts agree."""
    one = F.array(*[_without(i) for i in range(PARTS)])
    two = F.array(*[_without(*pair) for pair in combinations(range(PARTS), 2)])
    return F.when(F.col("used") == PARTS, two).when(F.col("used") >= 4, F.slice(one, 1, F.col("used"))).otherwise(F.array(_without()))


def line_hashes(docs: DataFrame, key: str, text: str, lead: int, min_words: int) -> DataFrame:
    """One slim row per line that isn't blank.

    It holds doc (key and text hash), pos, the line's own hash, its leaf, the packed hashes
    of its parts and how many of them are in use. A line of fewer than ``min_words`` words has
    a leaf of its own: one word says too much in it to be taken for a variable field.
    """
    lines = docs.select(
        F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("digest")).alias("doc"),
        F.posexplode(F.split(F.col(text), "\n")).alias("pos", "line"),
    )
    words = lines.select("doc", "pos", _words(F.col("line")).alias("words"))
    n = F.size("words")
    path = F.when(n >= min_words, F.slice("words", 1, lead)).otherwise(F.col("words"))
    return words.where(n > 0).withColumn("width", F.ceil(n / PARTS).cast("int")).select(
        "doc",
        "pos",
        F.xxhash64("words").alias("line"),
        F.xxhash64(n, path).alias("leaf"),
        F.ceil(n / F.greatest("width", F.lit(1))).cast("int").alias("used"),
        _packed(0).alias("head"),
        _packed(LANES).alias("tail"),
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """The distinct lines that a document after ``first`` has: ``line``, ``first`` (document of the template)."""
    distinct = lines.groupBy("line", "leaf", "used", "head", "tail").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last"), F.count("*").alias("n")
    )
    distinct = stored(distinct, "lines")
    # Most leaves hold one line, which is its own template.
    crowded = distinct.groupBy("leaf").agg(F.count("*").alias("lines")).where("lines > 1")
    views = (
        join_spread(distinct.drop("last"), crowded, "leaf", F.col("line"))
        .where("lines IS NOT NULL")
        .select("line", "first", "n", "leaf", "head", "tail", F.explode(_views()).alias("mask"))
        .select(
            "line", "first", "n",
            F.xxhash64("leaf", "mask", F.expr("head & mask.head"), F.expr("tail & mask.tail")).alias("view"),
        )
    )
    shared = (
        views.groupBy("view")
        .agg(F.min("first").alias("near_first"), F.max(F.struct("n", "line")).alias("top"), F.count("*").alias("lines"))
        .where("lines > 1")
    )
    followed = (
        join_spread(views, shared, "view", F.col("line"))
        .where("lines IS NOT NULL")
        .groupBy("line")
        .agg(F.min("first").alias("first"), F.min("near_first").alias("near_first"), F.max("top").alias("top"))
        .select("line", "first", "near_first", F.col("top.line").alias("template"))
    )
    followed = stored(followed, "followed-lines")
    templates = followed.groupBy("template").agg(F.min("first").alias("template_first"))
    earlier = join_spread(followed, templates, "template", F.col("line")).select(
        "line", F.least("near_first", "template_first").alias("first"), F.col("first").alias("last")
    )
    return (
        distinct.select("line", "first", "last").union(earlier)
        .groupBy("line").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .where("first != last").select("line", "first")
    )


def drop_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", lead: int = 3, min_words: int = 5
) -> DataFrame:
    """Remove lines whose template occurred in an earlier document, the order being that of ``key``.

    All columns stay; ``n_lines`` and ``n_dropped`` are added, replacing columns so named.
    Lines of fewer than ``min_words`` words go only if all their words are equal, digits aside.
    Blank lines always stay, as do repeats within one document.
    A document may end up empty; it isn't removed. Null texts stay null. Rows with equal key
    and text are one document and get the same text. A null key comes first.
    """
    kept = without(docs.columns, ["n_lines", "n_dropped"])
    lines = stored(line_hashes(docs, key, text, lead, min_words), "line-hashes")
    found = join_spread(lines.select("doc", "pos", "line"), repeated_lines(lines), "line", F.col("doc"))
    # Equal rows of a repeated document are one in the set.
    dropped = found.where("first != doc").groupBy("doc").agg(F.collect_set("pos").alias("dropped"))
    dropped = dropped.select(F.col("doc.key").alias("dropped_key"), F.col("doc.digest").alias("dropped_digest"), "dropped")
    # The documents' own columns stand in one, so that none is taken for another.
    rows = docs.select(
        F.struct(*[F.col(c) for c in kept]).alias("row"), F.col(key).alias("key"), F.xxhash64(text).alias("digest")
    )
    same = F.col("key").eqNullSafe(F.col("dropped_key")) & (F.col("digest") == F.col("dropped_digest"))
    own = F.col("row").getField(text)
    joined = rows.join(dropped, same, "left").withColumn("lines", F.split(own, "\n"))
    staying = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    remaining = F.when(F.col("dropped").isNull(), own).otherwise(
        F.array_join(F.transform(staying, lambda i: F.get("lines", i)), "\n")
    )
    return joined.select(
        *[(remaining if c.lower() == text.lower() else F.col("row").getField(c)).alias(c) for c in kept],
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).alias("n_dropped"),
    )
