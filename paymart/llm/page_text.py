"""Main text of web pages: boosted trees over blocks, and one consistent choice for a whole page.

Every block of a page gets the odds that it holds main text. Choosing blocks one by one
could keep a paragraph of a dropped sidebar. Instead the likeliest choice for the page is
taken in which a dropped block drops all within it, so a kept line has only kept blocks
around it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from paymart.llm.boosted_trees import BoostedTrees, fit_trees
from paymart.llm.page_samples import PageMaker
from paymart.llm.page_tree import FEATURES, Page, features, parse
from paymart.llm.tables import without


@dataclass
class PageModel:
    """How much tags and attribute words speak for main text, and the trees that weigh them."""

    known: dict[str, float]
    trees: BoostedTrees

    def texts(self, pages: Sequence[str]) -> list[str]:
        """The main text of each page, its lines joined by one space."""
        parsed = [parse(page) for page in pages]
        rows = [features(page, self.known) for page in parsed]
        odds = self.trees.log_odds(np.concatenate([np.zeros((0, FEATURES)), *rows]))
        ends = np.cumsum([len(r) for r in rows])[:-1]
        return [main_text(page, own) for page, own in zip(parsed, np.split(odds, ends))]


def main_text(page: Page, odds: np.ndarray) -> str:
    """The lines of the likeliest consistent choice of blocks; the page itself is always kept."""
    keep, drop = (-np.logaddexp(0, sign * odds) for sign in (-1, 1))
    parent = [b.parent for b in page.blocks]
    best = np.zeros(len(odds))  # of all choices within a kept block
    for i in range(len(odds) - 1, 0, -1):  # children stand after their parents
        keep[i] += best[i]
        best[parent[i]] += max(keep[i], drop[i])
        drop[parent[i]] += drop[i]
    kept = [True]
    for i in range(1, len(odds)):
        kept.append(kept[parent[i]] and bool(keep[i] >= drop[i]))
    return " ".join(line for block, line in page.lines if kept[block])


def _labels(page: Page, lines: list[str]) -> np.ndarray:
    """1 for blocks with main text in them."""
    main, out = {" ".join(line.split()) for line in lines}, np.zeros(len(page.blocks))
    for block, line in page.lines:
        while line in main and block >= 0 and not out[block]:
            out[block], block = 1, page.blocks[block].parent
    return out


@lru_cache(maxsize=2)
def train_page_model(pages: int = 1500, seed: int = 11) -> PageModel:
    """Train on made-up pages, half for the weight of names and half for the trees."""
    maker = PageMaker(seed)
    parsed = [(parse(html), lines) for html, lines in (maker.page() for _ in range(pages))]
    labelled = [(page, _labels(page, lines)) for page, lines in parsed]
    seen: dict[str, np.ndarray] = {}
    for page, labels in labelled[: pages // 2]:
        for block, label in zip(page.blocks, labels.astype(int)):
            for name in {f"<{block.tag}>", *block.words}:
                seen.setdefault(name, np.ones(2))[label] += 1
    known = {name: float(np.log(n[1] / n[0])) for name, n in seen.items()}
    rest = labelled[pages // 2 :]
    rows = np.concatenate([features(page, known) for page, _ in rest])
    return PageModel(known, fit_trees(rows, np.concatenate([labels for _, labels in rest])))


def extract_text(
    pages: DataFrame, model: PageModel, html: str = "html", keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """The main text of every page: ``keep`` and text (empty if there is none; null html is empty).

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined in page order by one space. A kept column named text is left out.
    """
    kept = without(keep, ["text"])
    own = pages.select(*kept, F.coalesce(F.col(html), F.lit("")).alias("_html"))
    schema = pa.schema([*to_arrow_schema(own.drop("_html").schema), ("text", pa.string())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                texts = pa.array(model.texts(rows.column(len(kept)).to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns[: len(kept)], texts], schema=schema)

    return own.mapInArrow(extract, from_arrow_schema(schema))
