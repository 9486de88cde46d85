"""The columns of a payment record: one table that reading, typing and staging share.

Each line has the name that staging gives a column, the name in the feed, the publication's
own header in lower case, and the type. Lines follow the order of the stored columns.
"""

from __future__ import annotations

from typing import NamedTuple

PRODUCT_SLOTS = 5

TEXT, AMOUNT, INTEGER, DATE = "text", "amount", "integer", "date"


class Field(NamedTuple):
    """A column; the feed's name is staging's, and the header is the feed's name, unless given."""

    name: str
    feed: str = ""
    header: str = ""
    kind: str = TEXT


def _fields(*lines: Field) -> list[Field]:
    return [f._replace(feed=f.feed or f.name, header=f.header or f.feed or f.name) for f in lines]


SCALARS = _fields(
    Field("record_id"),
    Field("change_type"),
    Field("covered_recipient_type"),
    Field("teaching_hospital_id"),
    Field("teaching_hospital_ccn"),
    Field("teaching_hospital_name"),
    Field("covered_recipient_profile_id"),
    Field("covered_recipient_npi"),
    Field("covered_recipient_first_name"),
    Field("covered_recipient_last_name"),
    Field("recipient_city"),
    Field("recipient_state"),
    Field("recipient_zip_code"),
    Field("recipient_country"),
    Field("covered_recipient_specialty_1"),
    Field("manufacturer_id", "payer_id", "applicable_manufacturer_or_applicable_gpo_making_payment_id"),
    Field("manufacturer_name", "payer_name", "applicable_manufacturer_or_applicable_gpo_making_payment_name"),
    Field("manufacturer_state", "payer_state", "applicable_manufacturer_or_applicable_gpo_making_payment_state"),
    Field("manufacturer_country", "payer_country", "applicable_manufacturer_or_applicable_gpo_making_payment_country"),
    Field("total_amount_of_payment_usdollars", kind=AMOUNT),
    Field("date_of_payment", kind=DATE),
    Field("number_of_payments", "number_of_payments_included", "number_of_payments_included_in_total_amount", INTEGER),
    Field("form_of_payment", "form_of_payment_or_transfer", "form_of_payment_or_transfer_of_value"),
    Field("nature_of_payment", "nature_of_payment_or_transfer", "nature_of_payment_or_transfer_of_value"),
    Field("dispute_status", "dispute_status_for_publication"),
    Field("related_product_indicator"),
    Field("program_year", kind=INTEGER),
    Field("payment_publication_date", kind=DATE),
)

# Columns of a product slot; its number follows each name.
SLOT = _fields(
    Field("product_name", "name_of_product", "name_of_drug_or_biological_or_device_or_medical_supply"),
    Field("product_category", "product_category_or_area", "product_category_or_therapeutic_area"),
    Field("covered_indicator", "covered_or_noncovered_indicator"),
    Field("product_type", "indicate_product_type", "indicate_drug_or_biological_or_device_or_medical_supply"),
    Field("ndc", "associated_ndc", "associated_drug_or_biological_ndc"),
    Field("pdi", "associated_pdi", "associated_device_or_medical_supply_pdi"),
)
# A slot that says only whether something is covered names no product.
NAMING_A_PRODUCT = [f.name for f in SLOT if f.name != "covered_indicator"]

SLOTS = [
    Field(*[f"{part}_{n}" for part in (f.name, f.feed, f.header)]) for n in range(1, PRODUCT_SLOTS + 1) for f in SLOT
]
FIELDS = SCALARS + SLOTS


def names_of(*kinds: str) -> list[str]:
    """Staging's names of all columns of some types."""
    return [f.name for f in FIELDS if f.kind in kinds]
