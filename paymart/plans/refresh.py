"""Apply a later refresh to the stored staging and model, working out only what it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.text import clean
from paymart.operators.model import build_model
from paymart.operators.staging import STAGING_COLUMNS, stage_feed
from paymart.plans.payments import FEED_STAGING_ORDER
from paymart.plans.warehouse import Warehouse, new_version
from paymart.sources.feed import raw


def offered_rows(refresh: DataFrame) -> DataFrame:
    """The refresh's first usable row per record id, of those not declared unchanged."""
    return stage_feed(refresh.where(~clean(raw(refresh, "change_type")).eqNullSafe(F.lit("UNCHANGED"))))


def without_known(new: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``new`` that ``stored`` doesn't have with equal ``columns``, the first one being a key.

    Stored rows are first cut to the new keys: a small ``new`` is broadcast for that, and the
    stored table isn't shuffled.
    """
    key = columns[0]
    touched = stored.select(*columns).join(new.select(key), key, "left_semi")
    old = touched.select(F.col(key).alias("_id"), F.struct(*columns).alias("_old"))
    same = (F.col(key) == F.col("_id")) & F.struct(*columns).eqNullSafe(F.col("_old"))
    return new.join(old, same, "left_anti")


def apply_refresh(wh: Warehouse, refresh: DataFrame) -> None:
    """Bring the warehouse's staging and model tables up to date with ``refresh``.

    A changed record replaces its staged row, payment, rejection and product rows whole, and
    leaves the payments if the fact no longer admits it. Payers and recipients that are new
    are added; known ones keep their rows. Only rows of changed records are written, and all
    tables change together. Applying the same refresh again changes nothing.
    """
    version = new_version()
    offered = wh.write("refresh_offered", offered_rows(refresh), version)
    columns = ["record_id", *[c for c in STAGING_COLUMNS if c != "record_id"]]
    changes = wh.write("refresh_changes", without_known(offered, wh.read("staging"), columns), version)
    model = build_model(changes, FEED_STAGING_ORDER).tables()
    last_id = wh.read("payment_product").agg(F.coalesce(F.max("payment_product_id"), F.lit(0))).first()[0]
    model["payment_product"] = model["payment_product"].withColumn(
        "payment_product_id", F.col("payment_product_id") + last_id
    )
    dimensions = ("manufacturer", "recipient")
    for name in dimensions:
        model[name] = without_known(model[name], wh.read(name), [f"{name}_id"])
    wh.merge({"staging": changes, **model}, changes.select("record_id"), only_added=dimensions)
