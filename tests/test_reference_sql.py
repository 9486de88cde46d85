"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

import math

import duckdb
import pytest

from paymart.plans import jobs
from paymart.plans.reference_sql import reference_sql

TABLES = ["payment_feed", "payment_feed_delta", "staged_payments", "slice_requests", "events"]

JOBS = {
    "amount_histogram": jobs.amount_histogram,
    "check_count": jobs.check_count,
    "check_warning": jobs.check_warning,
    "check_zero_rows": jobs.check_zero_rows,
    "dimension_latest_upsert": jobs.dimension_latest_upsert,
    "manufacturer_latest_upsert": jobs.manufacturer_latest_upsert,
    "event_value_concentration": jobs.event_value_concentration,
    "fact_constraints": jobs.fact_constraints,
    "flag_summary": jobs.flag_summary,
    "has_product": jobs.has_product,
    "load_counts": jobs.load_counts,
    "manufacturer_dim": jobs.manufacturer_dimension,
    "manufacturer_key": jobs.manufacturer_key_job,
    "payment_by_nature": jobs.payment_by_nature,
    "payment_concentration": jobs.payment_concentration,
    "payment_fact": jobs.payment_fact_job,
    "product_ids": jobs.product_ids_job,
    "product_unpivot": jobs.product_unpivot_job,
    "recipient_dim": jobs.recipient_dimension,
    "recipient_key": jobs.recipient_key_job,
    "recipient_specialty": jobs.recipient_specialty,
    "row_flags": jobs.row_flags,
    "slice_counts": jobs.slice_counts,
    "slice_request_counts": jobs.slice_request_counts,
    "specialty_series": jobs.specialty_series,
    "staging_fact_reconcile": jobs.staging_fact_reconcile,
    "state_quota": jobs.state_quota,
    "top_manufacturers": jobs.top_manufacturers,
    "top_products": jobs.top_products,
    "top_specialties": jobs.top_specialties,
    "type_amounts": jobs.type_amounts,
    "type_dates": jobs.type_dates,
    "type_integers": jobs.type_integers,
}


def normal(rows):
    def value(v):
        return round(v, 6) if isinstance(v, float) and not math.isnan(v) else v

    return sorted((tuple(value(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


def test_every_reference_query_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, duck, small_dir, name):
    expected = normal(duck.execute(reference_sql()[name]).fetchall())
    got = normal(JOBS[name](spark, small_dir).collect())
    assert got == expected
