"""Dimensional model built from staging: keys, dimensions, fact and product rows.

The fact derives both foreign keys with the same expressions the dimensions use,
so it needs no join to find them. Dimensions keep the first staged row per key in
staging order (or the last one, for a refresh), taken whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.text import prefixed, upper_ascii_underscored
from paymart.operators.ordering import first_per_key, sequence_numbers
from paymart.sources.columns import NAMING_A_PRODUCT, PRODUCT_SLOTS, SLOT

MISSING_MANUFACTURER = "MISSING-MANUFACTURER"
MISSING_PREFIX = "MISSING-"
CLINICIAN_PREFIX = "CR-"
HOSPITAL_PREFIX = "TH-"
UNKNOWN_RECIPIENT_TYPE = "Unknown"
FIRST_PROGRAM_YEAR = 2013
LAST_PROGRAM_YEAR = 2030

MANUFACTURER_COLUMNS = [
    "manufacturer_id",
    "manufacturer_name",
    "manufacturer_state",
    "manufacturer_country",
]
RECIPIENT_COLUMNS = [
    "recipient_id",
    "recipient_type",
    "covered_recipient_profile_id",
    "recipient_npi",
    "teaching_hospital_id",
    "teaching_hospital_ccn",
    "recipient_name",
    "recipient_city",
    "recipient_state",
    "recipient_zip_code",
    "recipient_country",
    "primary_specialty",
]
PAYMENT_COLUMNS = [
    "record_id",
    "manufacturer_id",
    "recipient_id",
    "payment_amount",
    "payment_date",
    "number_of_payments",
    "program_year",
    "publication_date",
    "nature_of_payment",
    "form_of_payment",
    "change_type",
    "dispute_status",
    "related_product_indicator",
]
PRODUCT_FIELDS = [f.name for f in SLOT]
PRODUCT_COLUMNS = ["record_id", "product_number", *PRODUCT_FIELDS]
REJECTED_COLUMNS = ["record_id", "amount_invalid", "count_invalid", "year_invalid"]


def manufacturer_key() -> Column:
    """The payer id; else ``MISSING-`` and the name with ASCII upper-cased and spaces
    as underscores; else ``MISSING-MANUFACTURER``. Never NULL."""
    from_name = prefixed(MISSING_PREFIX, upper_ascii_underscored("manufacturer_name"))
    return F.coalesce(F.col("manufacturer_id"), from_name, F.lit(MISSING_MANUFACTURER))


def recipient_key() -> Column:
    """``CR-`` and the profile id, else ``TH-`` and the hospital id, else NULL."""
    return F.coalesce(
        prefixed(CLINICIAN_PREFIX, "covered_recipient_profile_id"),
        prefixed(HOSPITAL_PREFIX, "teaching_hospital_id"),
    )


def manufacturer_rows(staging: DataFrame) -> DataFrame:
    """Every staged row as a payer dimension row, with its order columns kept."""
    name = F.coalesce(
        F.col("manufacturer_name"), F.col("manufacturer_id"), F.lit(MISSING_MANUFACTURER)
    )
    return staging.select(
        "*", manufacturer_key().alias("_mkey"), name.alias("_mname")
    )


def _manufacturer_project(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("_mkey").alias("manufacturer_id"),
        F.col("_mname").alias("manufacturer_name"),
        "manufacturer_state",
        "manufacturer_country",
    )


def manufacturer_dim(staging: DataFrame, order: Sequence[str]) -> DataFrame:
    """One row per payer key, described by the first staged row that carries it."""
    rows = manufacturer_rows(staging)
    return _manufacturer_project(first_per_key(rows, ["_mkey"], order))


def recipient_name() -> Column:
    """"first last" for a clinician (NULL if both are missing), the hospital name for a hospital."""
    person = F.nullif(
        F.trim(F.concat_ws(" ", "covered_recipient_first_name", "covered_recipient_last_name")),
        F.lit(""),
    )
    return (
        F.when(F.col("covered_recipient_profile_id").isNotNull(), person)
        .when(F.col("teaching_hospital_id").isNotNull(), F.col("teaching_hospital_name"))
    )


def recipient_rows(staging: DataFrame) -> DataFrame:
    """Staged rows with a buildable recipient key, with their order columns kept."""
    return staging.select("*", recipient_key().alias("_rkey")).where(F.col("_rkey").isNotNull())


def _recipient_project(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return rows.select(
        *keep,
        F.col("_rkey").alias("recipient_id"),
        F.coalesce(F.col("covered_recipient_type"), F.lit(UNKNOWN_RECIPIENT_TYPE)).alias(
            "recipient_type"
        ),
        "covered_recipient_profile_id",
        F.col("covered_recipient_npi").alias("recipient_npi"),
        "teaching_hospital_id",
        "teaching_hospital_ccn",
        recipient_name().alias("recipient_name"),
        "recipient_city",
        "recipient_state",
        "recipient_zip_code",
        "recipient_country",
        F.col("covered_recipient_specialty_1").alias("primary_specialty"),
    )


def recipient_dim(staging: DataFrame, order: Sequence[str]) -> DataFrame:
    """One row per recipient key, described by the first staged row that carries it.

    Rows get the dimension's columns before they are sorted, as these take less room.
    """
    rows = _recipient_project(recipient_rows(staging), keep=order)
    return first_per_key(rows, ["recipient_id"], order).drop(*order)


def constraint_flags(staging: DataFrame) -> DataFrame:
    """Staging with the three fact rules evaluated, NULL-safe, as booleans."""
    amount = F.col("total_amount_of_payment_usdollars")
    count = F.col("number_of_payments")
    year = F.col("program_year")
    return staging.select(
        "*",
        (amount.isNull() | (amount < 0)).alias("amount_invalid"),
        F.coalesce(count < 0, F.lit(False)).alias("count_invalid"),
        F.coalesce(~year.between(FIRST_PROGRAM_YEAR, LAST_PROGRAM_YEAR), F.lit(False)).alias(
            "year_invalid"
        ),
    )


def _admitted(flagged: DataFrame) -> Column:
    return ~(F.col("amount_invalid") | F.col("count_invalid") | F.col("year_invalid"))


def admitted(staging: DataFrame) -> DataFrame:
    """Staged rows the fact table admits."""
    flagged = constraint_flags(staging)
    return flagged.where(_admitted(flagged)).drop("amount_invalid", "count_invalid", "year_invalid")


def rejected(staging: DataFrame) -> DataFrame:
    """Staged rows the fact table rejects, with the rules each one breaks."""
    flagged = constraint_flags(staging)
    return flagged.where(~_admitted(flagged)).select(*REJECTED_COLUMNS)


def payment_rows(admitted_staging: DataFrame) -> DataFrame:
    """Fact columns of admitted staged rows; keys derived, not joined."""
    return admitted_staging.select(
        "record_id",
        manufacturer_key().alias("manufacturer_id"),
        recipient_key().alias("recipient_id"),
        F.col("total_amount_of_payment_usdollars").alias("payment_amount"),
        F.col("date_of_payment").alias("payment_date"),
        "number_of_payments",
        "program_year",
        F.col("payment_publication_date").alias("publication_date"),
        "nature_of_payment",
        "form_of_payment",
        "change_type",
        "dispute_status",
        "related_product_indicator",
    )


def payment_fact(staging: DataFrame) -> DataFrame:
    """One fact row per admitted staged payment."""
    return payment_rows(admitted(staging))


def product_rows(admitted_staging: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per slot that names a product, keeping the slot's number.

    The five slots are unpivoted by one ``inline`` over an array of structs, so
    staging is read once. ``keep`` columns of the staged row ride along.
    """
    slots = F.array(
        *[
            F.struct(
                F.lit(n).alias("product_number"),
                *[F.col(f"{field}_{n}").alias(field) for field in PRODUCT_FIELDS],
            )
            for n in range(1, PRODUCT_SLOTS + 1)
        ]
    )
    named = F.filter(
        slots, lambda s: F.coalesce(*[s[f] for f in NAMING_A_PRODUCT]).isNotNull()
    )
    return admitted_staging.select("record_id", *keep, F.inline(named))


def product_unpivot(staging: DataFrame) -> DataFrame:
    """Product child rows of admitted staged payments."""
    return product_rows(admitted(staging)).select(*PRODUCT_COLUMNS)


def product_ids(products_with_order: DataFrame, order: Sequence[str]) -> DataFrame:
    """Number product rows 1..N: all slot 1 rows first, then 2, ..., each in ``order``."""
    return sequence_numbers(
        products_with_order, ["product_number", *order], "payment_product_id"
    )


@dataclass
class PaymentModel:
    """The five model tables as DataFrames."""

    manufacturer: DataFrame
    recipient: DataFrame
    payment: DataFrame
    payment_product: DataFrame
    payment_rejected: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "manufacturer": self.manufacturer,
            "recipient": self.recipient,
            "payment": self.payment,
            "payment_product": self.payment_product,
            "payment_rejected": self.payment_rejected,
        }


def build_model(staging: DataFrame, order: Sequence[str]) -> PaymentModel:
    """All model tables from deduplicated staging in ``order``.

    Dimensions include the parties of rejected payments; product rows come only from
    admitted payments and are numbered by ``product_ids``.
    """
    ok = admitted(staging)
    products = product_rows(ok, keep=list(order))
    numbered = product_ids(products, order).select("payment_product_id", *PRODUCT_COLUMNS)
    return PaymentModel(
        manufacturer=manufacturer_dim(staging, order),
        recipient=recipient_dim(staging, order),
        payment=payment_rows(ok),
        payment_product=numbered,
        payment_rejected=rejected(staging),
    )


def latest_manufacturers(rows_in_order: DataFrame, order: Sequence[str]) -> DataFrame:
    """Payer dimension from the last row per key in ``order``."""
    rows = manufacturer_rows(rows_in_order)
    return _manufacturer_project(first_per_key(rows, ["_mkey"], order, descending=True))


def latest_recipients(rows_in_order: DataFrame, order: Sequence[str]) -> DataFrame:
    """Recipient dimension from the last row per key in ``order``."""
    rows = recipient_rows(rows_in_order)
    return _recipient_project(first_per_key(rows, ["_rkey"], order, descending=True))


def recipient_specialties(staging: DataFrame, order: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """One row per filled specialty field of each recipient's describing row.

    The describing row is the one ``recipient_dim`` takes (first in ``order``);
    field n of ``fields`` becomes ``specialty_number`` n.
    """
    first = first_per_key(recipient_rows(staging), ["_rkey"], order)
    entries = F.array(
        *[
            F.struct(F.lit(n).alias("specialty_number"), F.col(c).alias("specialty"))
            for n, c in enumerate(fields, start=1)
        ]
    )
    return (
        first.select(F.col("_rkey").alias("recipient_id"), F.inline(entries))
        .where(F.col("specialty").isNotNull())
    )
