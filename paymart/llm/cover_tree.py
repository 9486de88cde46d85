"""All pairs of vectors beyond a cosine, by traversing cover trees against each other.

On the unit sphere a cosine is a distance, so the triangle inequality holds. Equal vectors
are taken together first. The rest is dealt to blocks, each near one pivot, and every block
becomes a cover tree: nested levels of nodes whose radii halve, down to single vectors.

Two trees are traversed together from their roots. A pair of nodes whose centres lie
further apart than the threshold and both covering radii has no link and is left out; one
that lies within it in any case is linked as a whole; all others are replaced by their
children. Single vectors are compared by cosine in double precision, so the links are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.components import components
from paymart.llm.tables import join_spread, stored
from paymart.llm.tokens import ragged
from paymart.llm.vectors import lengths, matrix, usable

BLOCK_ROWS = 8192
# Radii below the root. In many dimensions wider nodes lie within reach of nearly all others.
RADII = (0.5, 0.25, 0.125)
# Pairs of children that are held at once; more are multiplied as matrices.
WIDE = 1 << 16
MARGIN = 1e-9


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of unit vectors row by row."""
    return np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", a, b), 0))


class CoverTree:
    """Unit vectors in tree order, and for each level where its nodes start, with their radii.

    A node's centre is its first vector. The first level is the root, the last has one node
    for each vector.
    """

    def __init__(self, unit: np.ndarray, starts: list[np.ndarray]):
        self.unit, self.starts = unit, starts
        self.ends = [np.append(s[1:], len(unit)) for s in starts]
        self.radii = []
        for start, end in zip(self.starts, self.ends):
            centre = np.repeat(start, end - start)
            self.radii.append(np.maximum.reduceat(distances(unit, unit[centre]), start))
            # Rounding gives a vector a small distance to itself.
            self.radii[-1][end - start == 1] = 0

    @classmethod
    def build(cls, unit: np.ndarray) -> tuple[np.ndarray, CoverTree]:
        """The tree of any unit vectors, and their order in it."""
        order, levels = np.arange(len(unit)), [np.array([0])]
        for radius in RADII:
            order, starts = cls._refine(unit, order, levels[-1], 1 - radius**2 / 2)
            levels.append(starts)
        levels.append(np.arange(len(unit)))
        return order, cls(unit[order], levels)

    @staticmethod
    def _refine(unit: np.ndarray, order: np.ndarray, starts: np.ndarray, least: float):
        """Cut every node into nodes of a smaller radius; its centre stays the centre of the first."""
        out, sizes = [], []
        for node in np.split(order, starts[1:]):
            alone, own = np.zeros(len(node), bool), unit[node]
            for low in range(0, len(node) if len(node) > 2 else 0, 1024):
                # Vectors with no other one in reach are nodes of their own.
                alone[low : low + 1024] = (own[low : low + 1024] @ own.T >= least).sum(axis=1) <= 1
            alone[0] = False
            rest = node[~alone]
            while len(rest):
                near = unit[rest] @ unit[rest[0]] >= least
                near[0] = True
                out.append(rest[near])
                sizes.append(int(near.sum()))
                rest = rest[~near]
            out.append(node[alone])
            sizes += [1] * int(alone.sum())
        return np.concatenate(out), np.cumsum(sizes) - sizes

    def children(self, level: int, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first child on the next level of each node, and how many it has."""
        first = np.searchsorted(self.starts[level + 1], self.starts[level][node])
        return first, np.searchsorted(self.starts[level + 1], self.ends[level][node]) - first


def _child_pairs(a: CoverTree, b: CoverTree, level: int, i: np.ndarray, j: np.ndarray):
    """All pairs of children of the node pairs, in portions of bounded size, with their dot products."""
    (fa, na), (fb, nb) = a.children(level, i), b.children(level, j)
    wide = na * nb > WIDE
    for one in np.flatnonzero(wide):
        yield from _wide_pairs(a, b, level + 1, np.arange(fa[one], fa[one] + na[one]), np.arange(fb[one], fb[one] + nb[one]))
    fa, na, fb, nb = (x[~wide] for x in (fa, na, fb, nb))
    sizes, low = np.cumsum(na * nb), 0
    while low < len(fa):
        high = max(low + 1, int(np.searchsorted(sizes, (sizes[low - 1] if low else 0) + WIDE, "right")))
        part = slice(low, high)
        row, partner = ragged(fa[part], na[part]), np.repeat(np.arange(low, high), na[part])
        x, y = np.repeat(row, nb[partner]), ragged(fb[partner], nb[partner])
        yield x, y, np.einsum("ij,ij->i", a.unit[a.starts[level + 1][x]], b.unit[b.starts[level + 1][y]])
        low = high


def _wide_pairs(a: CoverTree, b: CoverTree, level: int, x: np.ndarray, y: np.ndarray):
    """Every node of x with every node of y, by matrix products; pairs surely out of reach are left out.

    Single vectors, mostly the bulk, have no radius, so their products alone decide. Products in
    single precision, less their largest error, sort out most pairs; the rest is computed exactly.
    """
    limit = np.sqrt(2 - 2 * a.cosine)
    error = (a.unit.shape[1] + 4) * 2.0**-23
    for own in (x[a.radii[level][x] == 0], x[a.radii[level][x] > 0]):
        for other in (y[b.radii[level][y] == 0], y[b.radii[level][y] > 0]):
            if not len(own) or not len(other):
                continue
            reach = limit + MARGIN + a.radii[level][own].max() + b.radii[level][other].max()
            least = min(a.cosine, 1 - reach**2 / 2)
            columns = b.unit[b.starts[level][other]].astype(np.float32).T
            for low in range(0, len(own), 512):
                near = a.unit[a.starts[level][own[low : low + 512]]].astype(np.float32) @ columns >= least - error
                found = np.flatnonzero(near)
                for part in np.split(found, range(WIDE, len(found), WIDE)):
                    i, j = own[low + part // len(other)], other[part % len(other)]
                    dot = np.einsum("ij,ij->i", a.unit[a.starts[level][i]], b.unit[b.starts[level][j]])
                    yield i[dot >= least], j[dot >= least], dot[dot >= least]


def linked_ranges(a: CoverTree, b: CoverTree, cosine: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Ranges of vectors (start and end in a, start and end in b) that are linked as a whole."""
    limit, last, a.cosine = np.sqrt(2 - 2 * cosine), len(a.starts) - 1, cosine
    stack = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, i, j = stack.pop()
        level += 1
        for x, y, dot in _child_pairs(a, b, level - 1, i, j):
            gap = np.sqrt(np.maximum(2 - 2 * dot, 0))
            reach = a.radii[level][x] + b.radii[level][y]
            # Where a node is more than one vector, a pair must be clear of the threshold's rounding.
            full = np.where(reach == 0, dot >= cosine, gap + reach <= limit - MARGIN)
            open_ = ~full & (reach > 0) & (gap - reach <= limit + MARGIN)
            if open_.any() and level < last:
                stack.append((level, x[open_], y[open_]))
            if full.any():
                yield a.starts[level][x[full]], a.ends[level][x[full]], b.starts[level][y[full]], b.ends[level][y[full]]


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that links a[k] - b[k] connect each of n nodes to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def compare_blocks(a: CoverTree, b: CoverTree, copies: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked copies of every vector, and a linked vector that stands for its part of the component.

    Vectors of ``a`` come first, then those of ``b``; both are in tree order. For one block
    with itself only the first half has links.
    """
    size = len(a.unit)
    total = np.append(0, np.cumsum(copies))
    found, left, right = np.zeros(len(copies) + 1, np.int64), [], []
    for sa, ea, sb, eb in linked_ranges(a, b, cosine):
        sb, eb = sb + size, eb + size
        for (s, e), n in (((sa, ea), total[eb] - total[sb]), ((sb, eb), total[ea] - total[sa])):
            np.add.at(found, s, n)
            np.add.at(found, e, -n)
        left += [ragged(sa, ea - sa), np.repeat(sa, eb - sb)]
        right += [np.repeat(sb, ea - sa), ragged(sb, eb - sb)]
    none = np.zeros(0, np.int64)
    return np.cumsum(found)[:-1], roots(len(copies), np.concatenate([none, *left]), np.concatenate([none, *right]))


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _blocks(vectors: DataFrame, length: int) -> DataFrame:
    """One row per block: pivot and part name it; its centre and radius, and ids, copies and vectors as bytes."""
    n = vectors.count()
    wanted = -(-n // BLOCK_ROWS)
    # A pivot for each block, up to 1,024, from a hash order of the vectors.
    found = vectors.orderBy(F.xxhash64("id")).limit(min(wanted, 1024)).toArrow()
    pivots = _units(matrix(found["vector"], length))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = matrix(batch.column("vector"), length)
            best = (own @ pivots.T).argmax(axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best)], names=[*batch.schema.names, "pivot"])

    kinds = dict(vectors.dtypes)
    dealt = vectors.mapInArrow(near, ", ".join([f"{c} {kinds[c]}" for c in vectors.columns] + ["pivot int"]))
    dealt = stored(dealt, "dealt-vectors")
    parts = dealt.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    dealt = dealt.join(F.broadcast(parts), "pivot").withColumn(  # at most 1,024 pivots
        "part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    )
    stored_as = _stored_as(vectors)

    def build(rows: pa.Table) -> pa.Table:
        own = matrix(rows["vector"], length)
        unit = _units(own)
        centre = unit.mean(axis=0)
        radius = float(np.sqrt(((unit - centre) ** 2).sum(axis=1)).max())
        order, tree = CoverTree.build(unit)
        made = {k: [rows[k].to_numpy()[order].astype(np.int64).tobytes()] for k in ("id", "copies")}
        made |= {"vectors": [own[order].astype(stored_as).tobytes()], "starts": [[s.tolist() for s in tree.starts]]}
        name = {k: rows[k].slice(0, 1) for k in ("pivot", "part")}
        return pa.table({**name, "centre": [centre], "radius": [radius], **made})

    built = dealt.repartition(min(wanted + len(pivots), 4096), "pivot", "part").groupBy("pivot", "part").applyInArrow(
        build,
        "pivot int, part int, centre array<double>, radius double, "
        "id binary, copies binary, vectors binary, starts array<array<bigint>>",
    )
    return stored(built, "vector-blocks")


def _stored_as(vectors: DataFrame) -> str:
    """The type that holds the components of ``vector`` without loss."""
    return "<f4" if dict(vectors.dtypes)["vector"] == "array<float>" else "<f8"


def block_pairs(blocks: DataFrame, cosine: float) -> DataFrame:
    """Every pair of blocks that may have links, each block with itself too; the second one's columns begin with other_.

    Tasks read the stored blocks of both sides where they lie. A shuffle would write every
    block once for each partner, which grows with the square of the vectors.
    """
    other = blocks.select(*[F.col(c).alias(f"other_{c}") for c in blocks.columns])
    apart = F.sqrt(F.aggregate(F.zip_with("centre", "other_centre", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))
    limit = float(np.sqrt(2 - 2 * cosine)) + MARGIN
    once = F.struct("pivot", "part") <= F.struct("other_pivot", "other_part")
    near = apart - F.col("radius") - F.col("other_radius") <= limit
    return blocks.join(other.hint("shuffle_replicate_nl"), once & near)


def _classes(distinct: DataFrame, length: int, cosine: float) -> DataFrame:
    """Links and component of each distinct vector, all of one length: digest, id, n_links, component."""
    vectors = distinct.select("id", "copies", "vector")
    pairs, stored_as = block_pairs(_blocks(vectors, length), cosine), _stored_as(vectors)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                sides = []
                for side in ("", "other_"):
                    own = np.frombuffer(row[f"{side}vectors"], stored_as).astype(np.float64)
                    starts = [np.array(level) for level in row[f"{side}starts"]]
                    sides.append(CoverTree(_units(own.reshape(-1, length)), starts))
                a, b = sides
                ids, copies = (np.frombuffer(row[k] + row[f"other_{k}"], np.int64) for k in ("id", "copies"))
                found, root = compare_blocks(a, b, copies, cosine)
                if (row["pivot"], row["part"]) == (row["other_pivot"], row["other_part"]):
                    # Both halves are the same vectors, and each finds itself.
                    found[: len(a.unit)] -= copies[: len(a.unit)]
                    found[len(a.unit) :] = 0
                linked = np.flatnonzero(found > 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked]), pa.array(found[linked]), pa.array(ids[root[linked]])], names=["id", "n", "root"]
                )

    found = stored(pairs.mapInArrow(compare, "id long, n long, root long"), "vector-links")
    others = found.groupBy("id").agg(F.sum("n").alias("others"))
    parts = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    return distinct.select("digest", "id", "copies").join(others, "id", "left").join(
        parts.withColumnRenamed("node", "id"), "id", "left"
    ).select("digest", "id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component")


def _digest(vector: Column) -> Column:
    """A digest that only equal vectors share; -0.0 and 0.0 are one value, as in a cosine."""
    return F.md5(F.transform(vector, lambda x: F.when(x != 0, x)).cast("string").cast("binary"))


def near_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Links between vectors: ``key``, n_links (others linked directly), component_id and kept.

    Two vectors of one length are linked at a cosine of ``cosine`` or more. ``component_id`` is
    the smallest key that links reach, a vector's own if it has none; ``kept`` marks that vector.
    Equal vectors link with each other. Vectors that are null, zero or hold null or non-finite
    components have no links. An empty table gives an empty result.
    """
    rows = df.select(F.col(key).alias("vec"), F.when(usable(F.col(vector)), F.col(vector)).alias("vector"))
    # -0.0 and 0.0 are one value to a group, as in a cosine.
    groups = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec").alias("id"), F.count("*").alias("copies"))
    distinct = stored(groups.withColumn("digest", _digest(F.col("vector"))), "distinct-vectors")
    found = [_classes(distinct.where(F.size("vector") == length), length, cosine) for length in lengths(distinct, "vector")]
    if not found:
        alone = [F.lit(0).cast("long").alias("n_links"), F.col("vec").alias("component_id"), F.lit(True).alias("kept")]
        return rows.select(F.col("vec").alias(key), *alone)
    classes = reduce(DataFrame.unionByName, found).select(
        "digest", "n_links", F.coalesce("component", "id").alias("component_id")
    )
    keyed = rows.select("vec", _digest(F.col("vector")).alias("digest"))
    joined = join_spread(keyed, classes, "digest", F.col("vec"))
    component = F.coalesce("component_id", "vec")
    return joined.select(
        F.col("vec").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("vec")).alias("kept"),
    )
