"""Toxicity scores: subword vectors averaged into a linear softmax, trained with numpy.

A word's vector is the mean of the vectors of its character n-grams (3 to 6 bytes, with
marks at the word's ends), so a misspelt word shares most of its vector with the right one.
A text is the mean of its words, and a softmax over two classes reads it. Vectors and
softmax are trained together on a bounded sample of labelled texts.

The trained model is linear in the n-grams, so scoring needs one number for each n-gram
bucket: whole texts of any length are scored with a few passes over their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from paymart.llm.tables import stored, unused, without
from paymart.llm.tokens import groups, ragged

SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 20
DIMENSIONS = 4
# Chi-square of an n-gram's presence and the label, from which it has a vector. Others, most of
# them rare, could only name the texts they stand in. Chance alone passes about one in 10,000.
LEAST_CHI = 15.0
# The average of a long text is short; this factor gives the softmax a usable range.
SCALE = np.float32(1000)
# A text of fewer words counts as this many, so that one odd word doesn't decide it.
LEAST_WORDS = 50
# Labelled texts to train on, at most, for each label.
SAMPLE = 6000


def subwords(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram buckets of every word in a byte string, n-grams per word, and where words start.

    A word is a run of ASCII letters and bytes beyond ASCII. Both its neighbours count as one mark.
    """
    letter = (data >= 0x61) & (data <= 0x7A) | (data >= 0x80)
    edge = np.flatnonzero(np.diff(letter.astype(np.int8), prepend=0, append=0))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.zeros(0, np.int32), np.zeros(0, np.int64), starts
    # Words one after another with a mark before each and after it.
    lengths = ends - starts + 2
    first = np.cumsum(lengths) - lengths
    marked = np.zeros(int(lengths.sum()) + max(SIZES), np.uint32)
    marked[ragged(first + 1, lengths - 2)] = data[ragged(starts, lengths - 2)]
    counts = [np.maximum(lengths - n + 1, 0) for n in SIZES]
    per_word = np.sum(counts, axis=0)
    out, begin = np.empty(int(per_word.sum()), np.int32), np.cumsum(per_word) - per_word
    rolling = np.zeros(len(marked) - max(SIZES), np.uint32)
    for n in range(max(SIZES)):
        rolling = (rolling ^ marked[n : n + len(rolling)]) * np.uint32(0x01000193)
        if n + 1 in SIZES:
            own = counts[SIZES.index(n + 1)]
            value = rolling[ragged(first, own)] * np.uint32(0x9E3779B1) >> np.uint32(12)
            out[ragged(begin, own)] = value
            begin = begin + own
    return out, per_word, starts


@dataclass
class ToxicityModel:
    """One weight for each n-gram bucket, and the bias: all that scoring needs."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of the label 1 for each whole text; a text without words has the bias alone."""
        lower = pc.utf8_lower(pc.fill_null(texts, ""))
        sizes = pc.binary_length(lower).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        data = np.frombuffer(("\n".join(lower.to_pylist()) + "\n").encode(), np.uint8)
        buckets, per_word, starts = subwords(data)
        words = np.diff(np.searchsorted(starts, np.cumsum(sizes)), prepend=0)
        total = np.zeros(len(words))
        if len(starts):
            begin = np.cumsum(per_word) - per_word
            word = np.add.reduceat(np.append(self.weights[buckets], 0), begin) / np.maximum(per_word, 1)
            ends = np.append(0, np.cumsum(np.where(per_word > 0, word, 0), dtype=np.float64))
            total = np.diff(ends[np.append(0, np.cumsum(words))])
        logit = self.bias + total / np.maximum(words, LEAST_WORDS)
        return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def text_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-gram buckets of each text, the share of each in the text's average, and how many a text has."""
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    sizes = pc.binary_length(lower).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    buckets, per_word, starts = subwords(np.frombuffer(("\n".join(lower.to_pylist()) + "\n").encode(), np.uint8))
    word_text = np.searchsorted(np.cumsum(sizes), starts, "right")
    words = np.bincount(word_text, minlength=len(sizes))
    share = 1 / (np.maximum(per_word, 1) * np.maximum(words, LEAST_WORDS)[word_text])
    places, where = np.unique(np.repeat(word_text, per_word) * BUCKETS + buckets, return_inverse=True)
    shares = np.bincount(where, np.repeat(share, per_word), len(places)).astype(np.float32)
    return (places % BUCKETS).astype(np.int32), shares, np.bincount(places // BUCKETS, minlength=len(sizes))


def train(
    grams: np.ndarray,
    shares: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    odds_shift: float = 0.0,
    epochs: int = 12,
    batch: int = 128,
    seed: int = 7,
) -> ToxicityModel:
    """Train n-gram vectors and the softmax together, with Adam.

    Text i has ``counts[i]`` of the ``grams`` and their ``shares`` in its average, as
    ``text_grams`` gives them. ``odds_shift`` is added to the bias: the log odds of label 1
    among all texts less those in the sample. Labels that all agree give a model that knows
    only their share.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    weights = np.zeros(BUCKETS, np.float32)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(weights, float(np.log(share / (1 - share))))
    known, grams = np.unique(grams, return_inverse=True)
    begin = np.cumsum(counts) - counts
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.01, (len(known), DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.log(np.array([1 - share, share], np.float32))
    state = {name: [np.zeros_like(p), np.zeros_like(p)] for name, p in (("v", vectors), ("s", softmax), ("b", bias))}
    step = 0

    def adam(name: str, parameter: np.ndarray, at, gradient: np.ndarray, rate: float) -> None:
        first, second = state[name]
        first[at] = 0.9 * first[at] + 0.1 * gradient
        second[at] = 0.99 * second[at] + 0.01 * gradient**2
        hat = first[at] / (1 - 0.9**step), second[at] / (1 - 0.99**step)
        parameter[at] -= rate * hat[0] / (np.sqrt(hat[1]) + 1e-8)

    for epoch in range(epochs):
        order = rng.permutation(len(labels))
        rate = 0.02 * (1 - epoch / epochs)
        for low in range(0, len(order), batch):
            step += 1
            chosen = order[low : low + batch]
            own = ragged(begin[chosen], counts[chosen])
            text = np.repeat(np.arange(len(chosen)), counts[chosen])
            average = _sum(vectors[grams[own]] * shares[own][:, None], text, len(chosen)) * SCALE
            logits = average @ softmax + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            error /= len(chosen)
            back = (error @ softmax.T) * SCALE
            touched, place = np.unique(grams[own], return_inverse=True)
            adam("v", vectors, touched, _sum(back[text] * shares[own][:, None], place, len(touched)), rate)
            adam("s", softmax, slice(None), average.T @ error, rate)
            adam("b", bias, slice(None), error.sum(axis=0), rate)
    weights[known] = vectors @ (softmax[:, 1] - softmax[:, 0]) * SCALE
    return ToxicityModel(weights, float(bias[1] - bias[0] + odds_shift))


def _sum(values: np.ndarray, group: np.ndarray, n: int) -> np.ndarray:
    """Column sums of ``values`` by group."""
    return np.stack([np.bincount(group, column, n) for column in values.T], axis=1).astype(np.float32)


def _telling_grams(texts: DataFrame) -> np.ndarray:
    """N-gram buckets whose presence in a text goes with its label, by chi-square."""
    schema = pa.schema([("gram", pa.int32()), ("clean", pa.int64()), ("toxic", pa.int64())])

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for start, stop in groups(batch.column("text"), 1 << 20):
                rows = batch.slice(start, stop - start)
                grams, _, counts = text_grams(rows.column("text"))
                np.add.at(found, (np.repeat(rows.column("label").to_numpy(), counts), grams), 1)
        at = np.flatnonzero(found.any(axis=0))
        for start in range(0, len(at), 1 << 16):
            part = at[start : start + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), *map(pa.array, found[:, part])], schema=schema)

    sizes = dict(texts.groupBy("label").count().collect())
    clean, toxic = float(sizes.get(0, 0)), float(sizes.get(1, 0))
    n = clean + toxic
    total = F.col("clean") + F.col("toxic")
    gap = F.col("toxic") * clean - F.col("clean") * toxic
    chi = F.lit(n) * gap * gap / F.greatest(total * (F.lit(n) - total) * clean * toxic, F.lit(1.0))
    sums = texts.mapInArrow(present, from_arrow_schema(schema)).groupBy("gram")
    sums = sums.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    return np.sort(sums.where(chi >= LEAST_CHI).select("gram").toArrow()["gram"].to_numpy())


def fit_toxicity(
    docs: DataFrame, marks: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE
) -> ToxicityModel:
    """Train on at most ``sample`` distinct texts of each label, chosen by a hash of the text.

    ``marks`` has the labels of documents by ``key``. Null texts and labels other than 0 and 1
    aren't used; no rows give even odds. Tasks turn the texts into n-grams, so the driver
    holds the telling n-grams of the sample and no texts.
    """
    rows = docs.where(F.col(text).isNotNull()).select(
        F.col(key).alias("key"), F.xxhash64(text).alias("order"), F.col(text).alias("text")
    )
    marks = marks.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    # Copies of a text count once. Only hashes meet the labels, so that texts aren't shuffled.
    hashes = rows.select("key", "order").join(marks, "key").groupBy("label", "order").agg(F.count("*").alias("n"))
    hashes = stored(hashes, "labelled-hashes")
    clean, toxic = (hashes.where(F.col("label") == v).orderBy("order").limit(sample).drop("n") for v in (0, 1))
    found = rows.join(F.broadcast(clean.union(toxic)), "order").select("label", "order", "text").distinct()
    found = stored(found.withColumn("tie", F.md5("text")), "labelled-texts")
    telling = _telling_grams(found)
    schema = pa.schema(
        [("label", pa.int32()), ("order", pa.int64()), ("tie", pa.string()), ("grams", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))]
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in groups(batch.column("text"), 1 << 20):
                part = batch.slice(start, stop - start)
                grams, shares, counts = text_grams(part.column("text"))
                stays = np.isin(grams, telling)
                text_of = np.repeat(np.arange(len(counts)), counts)[stays]
                ends = np.append(0, np.cumsum(np.bincount(text_of, minlength=len(counts)))).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(v[stays])) for v in (grams, shares)]
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in schema.names[:3]], *lists], schema=schema)

    texts = found.mapInArrow(features, from_arrow_schema(schema)).toArrow()
    texts = texts.take(pc.sort_indices(texts.select(["label", "order", "tie"]), [(c, "ascending") for c in ("label", "order", "tie")]))
    labels = texts["label"].to_numpy().astype(np.int64)
    grams, shares = (texts[c].combine_chunks().flatten().to_numpy() for c in ("grams", "shares"))
    counts = pc.list_value_length(texts["grams"]).to_numpy().astype(np.int64)
    # All rows tell how common either label is, the sample has as many as it can of both.
    among_all = dict(hashes.groupBy("label").agg(F.sum("n")).collect())
    all_odds = (among_all.get(1, 0) + 1) / (among_all.get(0, 0) + 1)
    shift = float(np.log(all_odds * ((labels == 0).sum() + 1) / (labels.sum() + 1)))
    return train(grams, shares, counts, labels, shift)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) from each whole text.

    ``keep`` names the columns that stay, all by default. Null and empty texts get a score too.
    """
    kept = without(keep or docs.columns, ["score"])
    own = docs.select(*kept, F.col(text).alias(unused(kept, "text")))
    schema = pa.schema([*to_arrow_schema(docs.select(*kept).schema), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in groups(batch.column(len(kept)), 1 << 20):
                rows = batch.slice(start, stop - start)
                made = pa.array(model.scores(rows.column(len(kept))))
                yield pa.RecordBatch.from_arrays([*rows.columns[: len(kept)], made], schema=schema)

    return own.mapInArrow(score, from_arrow_schema(schema))
