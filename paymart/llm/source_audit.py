"""How the sources of a corpus differ in their words, language by language.

A source that speaks of other things than its language does, or in templates, shows in its
word frequencies. The audit gives the distance between any two sources of a language and
the words that a source uses more than its language.

Word counts come from one pass over the texts, in the way large inverted indexes are built:

1. A task numbers the words and counts the numbers per language and source with numpy. When
   its table is full, it writes the table as a run sorted by term and starts anew.
2. Terms are dealt to shards by hash. Each shard merges its sorted runs, so the counts of a
   term meet in one place and rare terms leave at once.
3. Distances start from the value that two sources have if neither uses a word. The shard
   of each word then corrects it, in a matrix of the sources, and only matrices are added up.

Frequencies are whole numbers, parts in a billion with a smoothed count, so every result is
exact and doesn't depend on the order of addition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paymart.llm.tables import stored
from paymart.llm.tokens import groups

# Counts in the table of a task before they are written as a run, and bytes of a text read at once.
RUN_TERMS = 2_000_000
PIECE_BYTES = 4 << 20
# A term counts if so many documents of its language have it.
LEAST_DOCUMENTS = 30
TOP_TERMS = 50
PARTS = 1_000_000_000
SMOOTHING = 5
# Elements of a matrix of frequencies, terms by sources, handled at once.
CELLS = 1 << 20

# A term is a run of ASCII letters and characters beyond ASCII; only ASCII letters are lowered.
_LETTERS = bytes(
    b if 0x61 <= b <= 0x7A or b >= 0x80 else b + 0x20 if 0x41 <= b <= 0x5A else 0x20 for b in range(256)
)
_RUNS = pa.schema(
    [("lang", pa.string()), ("term", pa.string()), ("source", pa.string()), ("n", pa.int64()), ("docs", pa.int64())]
)


def words(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, in pieces, so that a very long one isn't split at once."""
    data, start = text.encode().translate(_LETTERS), 0
    while len(data) - start > PIECE_BYTES:
        end = data.rfind(b" ", start, start + PIECE_BYTES)
        end = end if end > start else data.find(b" ", start + PIECE_BYTES)
        if end < 0:
            break
        yield data[start:end].split()
        start = end
    yield data[start:].split()


def _added_up(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """The distinct keys of all parts, ascending, and the sums of what stands beside them."""
    keys, *values = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def _text_terms(texts: list[str], numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """How often each text has each of its terms, by a key of the text's place and the term's number.

    ``numbers`` grows by the terms that it lacks.
    """
    parts, held, places, sizes = [], [], [], []

    def count() -> None:
        coded = pa.array(held, pa.binary()).dictionary_encode()
        own = np.array([numbers.setdefault(t, len(numbers)) for t in coded.dictionary.to_numpy(zero_copy_only=False)], np.int64)
        keys = np.repeat(np.array(places, np.int64) << 32, sizes)
        keys = np.sort(keys | own[coded.indices.to_numpy()]) if len(held) else keys
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
        parts.append((keys[first], np.diff(np.append(first, len(keys)))))
        for own in (held, places, sizes):
            own.clear()

    for place, text in enumerate(texts):
        for piece in words(text):
            if held and len(held) + len(piece) > PIECE_BYTES // 4:
                count()
            held += piece
            places.append(place)
            sizes.append(len(piece))
    count()
    return parts[0] if len(parts) == 1 else _added_up(parts)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of terms with their count and documents for each language and source, sorted by term.

    The empty term stands for a language and source as such: not all documents have words.
    """
    numbers, places = {b"": 0}, {}
    parts, held = [], 0

    def run() -> Iterator[pa.RecordBatch]:
        keys, n, docs = parts[0]
        terms = pa.array(list(numbers), pa.binary())
        langs, sources = (pa.array(own, pa.string()) for own in zip(*places))
        group, term = keys >> 32, keys & 0xFFFFFFFF
        rank = np.empty(len(terms), np.int64)
        rank[pc.sort_indices(terms).to_numpy()] = np.arange(len(terms))
        lang_rank = pc.rank(langs, tiebreaker="dense").to_numpy().astype(np.int64)
        order = np.argsort(lang_rank[group] << 32 | rank[term])
        terms = terms.cast(pa.string())
        for start in range(0, len(order), 50_000):
            part = order[start : start + 50_000]
            own, its_term = pa.array(group[part]), pa.array(term[part])
            columns = [langs.take(own), terms.take(its_term), sources.take(own), pa.array(n[part]), pa.array(docs[part])]
            yield pa.RecordBatch.from_arrays(columns, schema=_RUNS)

    for batch in batches:
        for start, stop in groups(batch.column("text"), PIECE_BYTES):
            rows = batch.slice(start, stop - start)
            langs, sources, texts = (rows.column(c).to_pylist() for c in ("lang", "source", "text"))
            group = np.array([places.setdefault(g, len(places)) for g in zip(langs, sources)], np.int64) << 32
            keys, n = _text_terms(texts, numbers)
            once = np.ones(len(keys), np.int64)
            parts += [(group[keys >> 32] | keys & 0xFFFFFFFF, n, once), (group, np.zeros_like(group), np.ones_like(group))]
            held += len(keys) + len(group)
            if held >= RUN_TERMS:
                parts = [_added_up(parts)]
                held = len(parts[0][0])
            if held >= RUN_TERMS // 2 and len(parts) == 1:
                yield from run()
                numbers, places = {b"": 0}, {}
                parts, held = [], 0
    if parts:
        parts = [_added_up(parts)]
        yield from run()


def term_counts(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Each kept term's count in each source that has it: lang, term, source, n, and n_lang of the language.

    A term is kept if at least ``least_documents`` documents of the language have it. The empty
    term marks every language and source that occurs. Null text, lang and source are empty.
    """
    empty = F.lit("")
    own = docs.select(*[F.coalesce(F.col(c), empty).alias(c) for c in ("lang", "source", "text")])
    order = ["lang", "term", "source"]
    runs = own.mapInArrow(_index, from_arrow_schema(_RUNS)).repartition("lang", "term").sortWithinPartitions(*order)
    merged = runs.groupBy(*order).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    return (
        merged.withColumn("n_lang", F.sum("n").over(term))
        .withColumn("in_docs", F.sum("docs").over(term))
        .where((F.col("term") == "") | (F.col("in_docs") >= least_documents))
        .select(*order, "n", "n_lang")
    )


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(PARTS * (n + SMOOTHING) / (total + SMOOTHING * terms)), exact for counts of any size."""
    wide = F.lit(PARTS).cast("decimal(10,0)") * (n + SMOOTHING).cast("decimal(20,0)")
    return F.call_function("div", wide, (total + SMOOTHING * terms).cast("decimal(20,0)")) + 1


def _corrections(shares: DataFrame, unused: dict[str, np.ndarray]) -> DataFrame:
    """For each pair of sources, by place: what the words add to the distance of two sources without words.

    ``shares`` has a row for each term with the places of its sources and their shares;
    ``unused`` has each language's sources' shares of a word that they don't use.
    """
    schema = pa.schema([("lang", pa.string()), ("one", pa.int32()), ("other", pa.int32()), ("correction", pa.int64())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for lang in set(langs):
                base = unused[lang]
                total = totals.setdefault(lang, np.zeros((len(base), len(base)), np.int64))
                rows = batch.filter(pa.array(langs == lang))
                for start in range(0, rows.num_rows, step := max(1, CELLS // len(base))):
                    part = rows.slice(start, step)
                    places, values = (part.column(c).flatten().to_numpy() for c in ("places", "shares"))
                    sizes = part.column("places").value_lengths().to_numpy()
                    table = np.tile(base, (part.num_rows, 1))
                    table[np.repeat(np.arange(part.num_rows), sizes), places] = values
                    for i in range(len(base) - 1):
                        apart = np.abs(table[:, i + 1 :] - table[:, i : i + 1]).sum(axis=0)
                        total[i, i + 1 :] += apart - part.num_rows * np.abs(base[i + 1 :] - base[i])
        for lang, total in totals.items():
            one, other = np.triu_indices(len(total), 1)
            found = [pa.array([lang] * len(one), pa.string()), pa.array(one.astype(np.int32))]
            found += [pa.array(other.astype(np.int32)), pa.array(total[one, other])]
            yield pa.RecordBatch.from_arrays(found, schema=schema)

    made = shares.mapInArrow(add, from_arrow_schema(schema))
    return made.groupBy("lang", "one", "other").agg(F.sum("correction").alias("correction"))


def source_divergence(
    docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """For each language and source: its distance to every other source, and its own words.

    Columns: lang, source, part, item, value, rank. In part ``pair`` the item is another source
    of the language, and the value adds up how far apart the two sources' shares of each kept
    term are. In part ``term`` the item is a term that the source has a larger share of than its
    language, and the value is by how much; the first ``top_terms`` stay. Ranks run by value,
    largest first, ties by item. Null and empty lang and source count as one value. Documents
    without words have part in pairs too; a language without kept terms has distances of 0.

    The table of sources goes to all tasks and their pairs are held as a matrix: both are
    no larger than the result, which has every pair.
    """
    counts = stored(term_counts(docs, least_documents), "term-counts")
    found = F.col("term") != ""
    groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    first = F.row_number().over(Window.partitionBy("lang", "term").orderBy("source")) == 1
    langs = counts.withColumn("first", first & found).groupBy("lang").agg(
        F.count_if("first").alias("terms"), F.sum("n").alias("total_lang")
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = groups.join(langs, "lang").select(
        "*", place.alias("place"), F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).alias("unused")
    )
    groups = stored(groups, "sources")
    shares = counts.where(found).join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "place",
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("n_lang"), F.col("total_lang"), F.col("terms")).alias("share_lang"),
    )
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    terms = (
        shares.where("share > share_lang")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("share_lang")).alias("value"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top_terms)
    )
    unused: dict[str, list[int]] = defaultdict(list)
    for row in groups.where("terms > 0").orderBy("lang", "place").toLocalIterator():
        unused[row["lang"]].append(row["unused"])
    entry = F.collect_list(F.struct("place", "share"))
    by_term = shares.groupBy("lang", "term").agg(entry.alias("found")).select(
        "lang", F.col("found.place").alias("places"), F.col("found.share").alias("shares")
    )
    corrections = _corrections(by_term, {lang: np.array(own, np.int64) for lang, own in unused.items()})
    both = corrections.unionByName(corrections.select("lang", F.col("one").alias("other"), F.col("other").alias("one"), "correction"))
    other = groups.select("lang", F.col("place").alias("other"), F.col("source").alias("item"), F.col("unused").alias("other_unused"))
    value = F.col("terms") * F.abs(F.col("unused") - F.col("other_unused")) + F.col("correction")
    pairs = (
        groups.withColumnRenamed("place", "one")
        .join(other, "lang")
        .where("one != other")
        .join(both, ["lang", "one", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce(value, F.lit(0)).alias("value"))
        .withColumn("rank", F.row_number().over(best))
    )
    return pairs.unionByName(terms)
