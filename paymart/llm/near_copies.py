"""Near-copies of texts: weighted min-hash over TF-IDF shingles, banded and verified.

1. Every word's document frequency over all texts is kept in a count-min sketch of fixed
   size. A shingle (five words) weighs as often as it occurs in the text times the mean
   inverse document frequency of its words. Word frequencies are used because a shingle's
   own would fall with every copy of its text and push large groups of copies apart.
2. Improved consistent weighted sampling draws 30 samples per text. Two texts agree in a
   sample with a probability equal to their weighted Jaccard similarity. Three samples make
   a band; texts that share one of ten bands are candidates: at a similarity of 0.8 fewer
   than one pair in a thousand is missed, at 0.85 fewer than one in ten thousand.
3. Candidates are compared exactly, in groups of texts with the same band. A large group is
   cut into blocks and every pair of blocks is a group of its own, so no task holds it whole.
   A group returns only the links of a spanning forest, never all its pairs.
4. Links between texts, and equal texts, make the classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paymart.llm.components import components
from paymart.llm.tables import join_spread, stored
from paymart.llm.tokens import groups

SHINGLE = 5
BANDS, ROWS = 10, 3
SKETCH = (2, 1 << 16)
BLOCK_TEXTS = 1024
# Bytes of text handled at once: their words and shingles take up to a hundred times as much.
GROUP_BYTES = 1 << 19
U64 = np.uint64
ODD = U64(0x9E3779B97F4A7C15)
# An odd factor for each of a shingle's words, so that their order counts.
PLACES = np.full(SHINGLE, ODD).cumprod()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(29))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word in lower case, and how many words each text has."""
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    sizes = pc.binary_length(lower).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    data = np.frombuffer(("\n".join(lower.to_pylist()) + "\n").encode(), np.uint8)
    solid = data > 0x20
    before = np.concatenate([[False], solid[:-1]])
    starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(~solid & before)
    words = np.searchsorted(starts, np.cumsum(sizes))
    counts = np.diff(words, prepend=0)
    if not len(starts):
        return np.zeros(0, U64), counts
    lengths = ends - starts
    at = np.flatnonzero(solid)
    place = np.arange(len(at)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), ODD))
    return mix(np.add.reduceat((data[at] + U64(1)) * powers[place], np.cumsum(lengths) - lengths)), counts


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of the first column the words of each sketch cell occur; cell -1 counts the texts."""
    rows, width = SKETCH
    found, texts = np.zeros(rows * width, np.int64), 0
    for batch in batches:
        for start, stop in groups(batch.column(0), GROUP_BYTES):
            words, counts = word_hashes(batch.column(0).slice(start, stop - start))
            texts += len(counts)
            doc = np.repeat(np.arange(len(counts), dtype=U64), counts)
            for row in range(rows):
                cell = words >> U64(16 * row) & U64(width - 1)
                pairs = np.sort(doc << U64(16) | cell)
                first = np.concatenate([[True], pairs[1:] != pairs[:-1]])[: len(pairs)]
                once = (pairs[first] & U64(width - 1)).astype(np.int64)
                found[row * width : (row + 1) * width] += np.bincount(once, minlength=width)
    used = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(used, -1)), pa.array(np.append(found[used], texts))], names=["cell", "n"]
    )


def word_frequencies(docs: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """A count-min sketch of the words' document frequencies over all texts, and the number of texts."""
    totals = docs.select(text).mapInArrow(count_words, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = totals.toArrow()  # at most as many rows as the sketch has cells
    sketch, cell = np.zeros(SKETCH[0] * SKETCH[1] + 1, np.int64), found["cell"].to_numpy()
    sketch[cell] = found["n"].to_numpy()  # cell -1, the last, has the number of texts
    return sketch[:-1].reshape(SKETCH), int(sketch[-1])


class Shingles:
    """Weighted shingles of texts, given the document frequencies of words.

    A shingle is 36 bits of hash and 8 bits of weight (a power of a small base), so that a
    sort groups a text's shingles and brings their weights along.
    """

    def __init__(self, sketch: np.ndarray, texts: int):
        # From 1 for a word of every text to about 2 for a rare one: a rare word that an edit
        # brings in doesn't outweigh the words around it.
        rarity = np.log1p((texts + 1) / np.maximum(sketch, 1)) / np.log(texts + 2)
        self.idf = (1 + rarity).astype(np.float32)
        self.weights = (2.0 ** (np.arange(256) / 16 - 8)).astype(np.float32)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct shingles (hash), how often each occurs, its weight, and shingles per text.

        A text of one to four words is one shingle; an empty one has none.
        """
        words, counts = word_hashes(texts)
        width = U64(SKETCH[1] - 1)
        # The least count is the closest one, so the largest inverse frequency.
        cells = ((words >> U64(16 * row) & width).astype(np.int64) for row in range(SKETCH[0]))
        idf = np.maximum(*(own[cell] for own, cell in zip(self.idf, cells)))
        n = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
        doc = np.repeat(np.arange(len(counts)), n)
        at = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n) + np.repeat(np.cumsum(counts) - counts, n)
        end = np.cumsum(counts)[doc]
        total, weight, size = np.zeros(len(at), U64), np.zeros(len(at), np.float32), np.zeros(len(at), np.float32)
        for j in range(SHINGLE):
            inside = at + j < end
            where = np.minimum(at + j, len(words) - 1)
            total += np.where(inside, words[where] * PLACES[j], U64(0))
            weight += np.where(inside, idf[where], 0)
            size += inside
        level = np.clip(np.rint(16 * (np.log2(weight / np.maximum(size, 1)) + 8)), 0, 255)
        keys = np.sort(doc.astype(U64) << U64(44) | mix(total) >> U64(28) << U64(8) | level.astype(U64))
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
        times = np.diff(np.append(first, len(keys)))
        keys = keys[first]
        per_text = np.bincount((keys >> U64(44)).astype(np.int64), minlength=len(counts))
        return keys >> U64(8) & U64((1 << 36) - 1), times, self.weights[(keys & U64(255)).astype(np.int64)], per_text


def weighted_samples(shingle: np.ndarray, weight: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Consistent weighted samples: one row per text that has shingles, BANDS * ROWS columns.

    For each shingle and sample, r and c follow a Gamma(2, 1) and b a uniform distribution,
    drawn from the shingle's hash. The weight is cut to t, a step of a grid that r and b
    set; the shingle with the least c / exp(r * (t - b + 1)) is the sample, together with t.
    """
    starts = (np.cumsum(per_text) - per_text)[per_text > 0]
    log_weight, unit = np.log(weight.astype(np.float32)), np.float32(2**-24)
    out = np.empty((len(starts), BANDS * ROWS), np.uint32)

    def uniform(bits: np.ndarray) -> np.ndarray:
        return ((bits & U64(0xFFFFFF)).astype(np.int32).astype(np.float32) + np.float32(0.5)) * unit

    for k in range(BANDS * ROWS):
        one = mix((shingle + U64(k + 1)) * ODD + U64(k))
        two = mix(one * ODD)
        r = -np.log(uniform(one) * uniform(one >> U64(24)))
        c = np.log(-np.log(uniform(two) * uniform(two >> U64(24))))
        b = ((one >> U64(48)).astype(np.int32)).astype(np.float32) * np.float32(2**-16)
        t = np.floor(log_weight / r + b)
        value = c - r * (t - b + 1) + np.float32(512)  # positive, so that its bits sort like it
        name = (shingle + t.astype(np.int64).astype(U64) * ODD) & U64(0xFFFFFFFF)
        best = np.minimum.reduceat(value.view(np.uint32).astype(U64) << U64(32) | name, starts)
        out[:, k] = (best & U64(0xFFFFFFFF)).astype(np.uint32)
    return out


def text_bands(docs: DataFrame, shingles: Shingles, key: str, text: str) -> DataFrame:
    """One slim row per text: key, digest (of the text) and bands; texts without words have no bands."""
    own = docs.select(F.col(key).alias("key"), F.md5(F.col(text)).alias("digest"), F.col(text).alias("text"))
    schema = StructType([*own.drop("text").schema, *StructType.fromDDL("bands array<bigint>")])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in groups(batch.column("text"), GROUP_BYTES):
                rows = batch.slice(start, stop - start)
                found, times, weight, per_text = shingles.of(rows.column("text"))
                bands = np.zeros((len(per_text), BANDS), np.int64)
                if len(found):
                    drawn = weighted_samples(found, times * weight, per_text).astype(U64)
                    for band in range(BANDS):
                        value = np.full(len(drawn), band + 1, U64)
                        for row in range(ROWS):
                            value = mix(value * ODD + drawn[:, band * ROWS + row])
                        bands[per_text > 0, band] = value.view(np.int64)
                offsets = np.append(0, np.cumsum(np.where(per_text > 0, BANDS, 0))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands[per_text > 0].ravel()))
                yield pa.RecordBatch.from_arrays([*rows.columns[:2], lists], names=["key", "digest", "bands"])

    return own.mapInArrow(sample, schema)


def candidate_groups(texts: DataFrame) -> DataFrame:
    """Texts by the bands they share with another one: digest, key, and the groups to compare them in.

    ``texts`` has one row per distinct text. A band is left out if all its texts also share
    one earlier band, where they are compared already.
    """
    members = texts.select("digest", "key", "bands", F.posexplode("bands").alias("band", "value"))
    shared = members.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, ["band", "value"]), "band-members")
    same = [
        (F.lit(i) < F.col("band")) & (F.min(F.col("bands")[i]) == F.max(F.col("bands")[i])) for i in range(BANDS - 1)
    ]
    seen = same[0]
    for one in same[1:]:
        seen = seen | one
    wanted = members.groupBy("band", "value").agg(F.max("n").alias("n"), seen.alias("seen")).where("NOT seen")
    group = F.struct("band", "value", F.ceil(F.col("n") / BLOCK_TEXTS).cast("int").alias("blocks"))
    return (
        members.drop("n").join(wanted, ["band", "value"])
        .groupBy("digest", "key").agg(F.collect_list(group).alias("groups"))  # at most one for each band
    )


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """A spanning forest of a symmetric link matrix, as pairs of indexes."""
    left, edges = np.flatnonzero(linked.any(axis=1)), []
    free = np.zeros(len(linked), bool)
    free[left] = True
    for root in left:
        if not free[root]:
            continue
        free[root], queue = False, [root]
        while queue:
            node = queue.pop()
            near = np.flatnonzero(linked[node] & free)
            free[near] = False
            edges += [(node, other) for other in near.tolist()]
            queue += near.tolist()
    return edges


def compare(sets: list[np.ndarray], weights: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which texts have a weighted Jaccard similarity of ``threshold`` or more, as a matrix.

    A shingle that occurs several times counts as that many elements, so two texts share the
    lesser number. Elements of one text alone only add to its total.
    """
    n = len(sets)
    totals = np.array([w.sum(dtype=np.float64) for w in weights])
    text = np.repeat(np.arange(n), [len(s) for s in sets])
    element, weight = np.concatenate(sets), np.concatenate(weights).astype(np.float64)
    order = np.argsort(element, kind="stable")
    element, text, weight = element[order], text[order], weight[order]
    new = np.concatenate([[True], element[1:] != element[:-1]])
    column = np.cumsum(new) - 1
    several = np.bincount(column) > 1
    keep = several[column]
    column, text, weight = (np.cumsum(several) - 1)[column[keep]], text[keep], weight[keep]
    common = np.zeros((n, n))
    for first in range(0, int(several.sum()), 4096):  # a strip of elements at a time
        low, high = np.searchsorted(column, [first, first + 4096])
        strip = np.zeros((n, 4096))
        strip[text[low:high], column[low:high] - first] = np.sqrt(weight[low:high])
        common += strip @ strip.T
    linked = common >= threshold * (totals[:, None] + totals[None, :] - common) - 1e-9
    np.fill_diagonal(linked, False)
    return linked


def text_links(docs: DataFrame, candidates: DataFrame, shingles: Shingles, key: str, text: str, threshold: float) -> DataFrame:
    """Verified links between candidate texts that connect all similar ones: a and b (digests)."""
    own = docs.select(F.col(key).alias("own_key"), F.md5(F.col(text)).alias("own_digest"), F.col(text).alias("text"))
    chosen = own.join(
        candidates, F.col("own_key").eqNullSafe(F.col("key")) & (F.col("own_digest") == F.col("digest"))
    ).select("digest", "groups", "text")
    schema = StructType([*chosen.drop("text").schema, *StructType.fromDDL("elements binary, weights binary")])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in groups(batch.column("text"), GROUP_BYTES):
                rows = batch.slice(start, stop - start)
                found, times, weight, per_text = shingles.of(rows.column("text"))
                number = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
                elements = (mix(np.repeat(found, times) + number.astype(U64) * ODD) >> U64(32)).astype(np.uint32)
                cuts = np.append(0, np.cumsum(times))[np.cumsum(per_text)][:-1]
                parts = zip(np.split(elements, cuts), np.split(np.repeat(weight, times), cuts))
                made = [(e.tobytes(), w.astype(np.float16).tobytes()) for e, w in parts]
                columns = [pa.array([m[i] for m in made], pa.binary()) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*rows.columns[:2], *columns], names=schema.names)

    # A text of a group cut into blocks meets every block, itself included.
    each = chosen.mapInArrow(weigh, schema).withColumn("group", F.explode("groups")).drop("groups")
    block = F.pmod(F.xxhash64("digest"), F.col("group.blocks")).cast("int")
    each = each.withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("group.blocks") - 1))
    )

    def link(rows: pa.Table) -> pa.Table:
        digest = rows["digest"].to_pylist()
        sets = [np.frombuffer(e, np.uint32) for e in rows["elements"].to_pylist()]
        weights = [np.frombuffer(w, np.float16) for w in rows["weights"].to_pylist()]
        pairs = forest(compare(sets, weights, threshold))
        return pa.table({"a": [digest[i] for i, _ in pairs], "b": [digest[j] for _, j in pairs]}, pa.schema([("a", pa.string()), ("b", pa.string())]))

    return each.groupBy(
        "group.band", "group.value", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    ).applyInArrow(link, "a string, b string")


def near_copy_classes(
    docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8
) -> DataFrame:
    """The class of every text: ``key``, text_md5, class_id (its smallest key), class_size and kept.

    Texts are linked at a weighted Jaccard similarity of ``threshold`` or more; a class holds
    all that links connect. Equal texts are one class, and so are all texts without words.
    ``kept`` marks the row with the smallest key (then text_md5); rows equal in key and text
    count as one document. A null text is empty. Null keys are never a class's id unless all are.
    """
    docs = docs.select(F.col(key).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    shingles = Shingles(*word_frequencies(docs, "text"))
    rows = stored(text_bands(docs, shingles, "doc", "text"), "text-bands")
    # All texts without words are alike, whatever their white space.
    rows = rows.withColumn("text_md5", F.col("digest")).withColumn("digest", F.when(F.size("bands") > 0, F.col("digest")).otherwise(F.lit("")))
    texts = rows.where("digest != ''").groupBy("digest").agg(F.min("key").alias("key"), F.first("bands").alias("bands"))
    links = text_links(docs, candidate_groups(texts), shingles, "doc", "text", threshold)
    nodes = components(links).select(F.col("node").alias("digest"), "component")
    classed = join_spread(rows.drop("bands"), nodes, "digest", F.col("key")).withColumn(
        "component", F.coalesce("component", "digest")
    )
    classes = classed.groupBy("component").agg(
        F.min("key").alias("class_id"),
        F.count("*").alias("class_size"),
        F.min(F.struct(F.col("key").isNull().alias("none"), "key", "text_md5")).alias("best"),
    )
    chosen = F.struct(F.col("key").isNull().alias("none"), "key", "text_md5")
    return join_spread(classed, classes, "component", F.col("key")).select(
        F.col("key").alias(key), "text_md5", "class_id", "class_size", (F.col("best").eqNullSafe(chosen)).alias("kept")
    )


def keep_one_of_each_class(
    docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8
) -> DataFrame:
    """The rows of ``docs`` that ``near_copy_classes`` keeps, with all their columns.

    Of rows equal in key and text one stays.
    """
    classes = near_copy_classes(docs, key, text, threshold)
    kept = classes.where("kept").select(F.col(key).alias("_kept"), F.col("text_md5").alias("_kept_md5")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("_key"), F.md5(F.coalesce(F.col(text), F.lit(""))).alias("_md5"))
    one = Window.partitionBy("_key", "_md5").orderBy("_key")
    return (
        rows.join(kept, F.col("_key").eqNullSafe(F.col("_kept")) & (F.col("_md5") == F.col("_kept_md5")), "left_semi")
        .withColumn("_n", F.row_number().over(one)).where("_n = 1").select("row.*")
    )
