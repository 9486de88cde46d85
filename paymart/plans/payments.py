"""The payments pipeline: slice, stage, check, model, check, report, check.

``run_payments`` is the main entry point and ``rebuild_from_staging`` the second
one. Both write through a ``Warehouse``: staging, the five model tables and the
seven report datasets are new versions, and model tables are published only
after the final gate passes. Each stage reads back what the previous one wrote,
so no plan grows across stages and a failed stage can be rerun on its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from paymart.operators import analytics, quality
from paymart.operators.model import PaymentModel, build_model
from paymart.operators.slicing import state_quota, wanted_states
from paymart.operators.staging import load_counts, stage_feed, stage_rows, staging_dedup
from paymart.plans.export import export_csv, read_csv_export
from paymart.plans.warehouse import Warehouse, new_version
from paymart.sources.feed import FEED_ORDER

DEFAULT_STATES = ("TX", "NY")
DEFAULT_MAX_RECORDS = 250_000

# Staging built from a feed is ordered by load batch, then source order.
FEED_STAGING_ORDER = ["_batch", *FEED_ORDER]
# Stored staging carries its own order column within each batch.
STORED_STAGING_ORDER = ["_batch", "_ord"]

MODEL_TABLES = ["manufacturer", "recipient", "payment", "payment_product", "payment_rejected"]
REPORT_NAMES = [
    "top_manufacturers",
    "payment_by_nature",
    "payment_concentration",
    "top_products",
    "top_specialties",
    "specialty_series",
    "amount_histogram",
]
# Report columns holding money, written as plain two-place decimals.
MONEY_COLUMNS = {
    "top_manufacturers": ["total_payment_amount", "avg_payment_amount"],
    "payment_by_nature": ["total_payment_amount", "avg_payment_amount"],
    "payment_concentration": ["top_1pct_amount"],
    "top_products": ["total_associated_amount"],
    "top_specialties": ["total_payment_amount"],
    "specialty_series": ["total_payment_amount"],
    "amount_histogram": [],
}
# Order in which each report's rows are written: (column, descending) pairs.
REPORT_ORDER = {
    "top_manufacturers": [("total_payment_amount", True), ("manufacturer_name", False)],
    "payment_by_nature": [("total_payment_amount", True), ("nature_of_payment", False)],
    "payment_concentration": [],
    "top_products": [
        ("total_associated_amount", True),
        ("product_name", False),
        ("product_type", False),
    ],
    "top_specialties": [("total_payment_amount", True), ("primary_specialty", False)],
    "specialty_series": [("position", False)],
    "amount_histogram": [("bin", False)],
}

CHECK_REPORT_SCHEMA = StructType(
    [
        StructField("layer", StringType()),
        StructField("check_name", StringType()),
        StructField("severity", StringType()),
        StructField("observed", DoubleType()),
        StructField("expected", StringType()),
        StructField("passed", BooleanType()),
    ]
)
AUDIT_SCHEMA = StructType(
    [
        StructField("states", ArrayType(StringType())),
        StructField("max_records", LongType()),
        StructField("rows_read", LongType()),
        StructField("rows_matched", LongType()),
        StructField("offered", LongType()),
        StructField("skipped", LongType()),
        StructField("staged", LongType()),
        StructField("payments", LongType()),
        StructField("products", LongType()),
        StructField("run_status", StringType()),
    ]
)


def stage_whole_feed(feed: DataFrame, loaded_at: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Staging of one load of a whole feed: usable rows, first per record id."""
    return stage_feed(feed, loaded_at=loaded_at, keep=keep)


def feed_model(feed: DataFrame) -> PaymentModel:
    """The model built from a whole feed (all states, no quota), lazily.

    Staging is not materialized: each model table re-reads the feed, and column
    pruning reaches through the deduplication, so each branch scans and shuffles
    only the handful of columns it needs. That moves less data than writing all
    staging columns once and reading them back; the pipeline, which keeps staging
    as a product, writes it.
    """
    return build_model(stage_whole_feed(feed), FEED_STAGING_ORDER)


def reports(model: PaymentModel) -> dict[str, DataFrame]:
    """The seven report results of a model, lazily."""
    top_specialties = analytics.top_specialties(model.payment, model.recipient)
    return {
        "top_manufacturers": analytics.top_manufacturers(model.payment, model.manufacturer),
        "payment_by_nature": analytics.payment_by_nature(model.payment),
        "payment_concentration": analytics.payment_concentration(model.payment),
        "top_products": analytics.top_products(model.payment_product, model.payment),
        "top_specialties": top_specialties,
        "specialty_series": analytics.specialty_series(top_specialties),
        "amount_histogram": analytics.amount_histogram(model.payment),
    }


def write_model(wh: Warehouse, model: PaymentModel, version: str) -> PaymentModel:
    """Write the five model tables as a new (unpublished) version and read them back."""
    stored = {name: wh.write(name, df, version) for name, df in model.tables().items()}
    return PaymentModel(**stored)


def report_path(wh: Warehouse, name: str, version: str) -> str:
    return f"{wh.root}/reports/v={version}/{name}"


def publish_reports(wh: Warehouse, model: PaymentModel, version: str) -> dict[str, str]:
    """Write the seven reports as CSV datasets; returns their paths."""
    paths = {}
    for name, df in reports(model).items():
        path = report_path(wh, name, version)
        export_csv(df, path, MONEY_COLUMNS[name], REPORT_ORDER[name])
        paths[name] = path
    return paths


def missing_outputs(spark: SparkSession, paths: dict[str, str]) -> int:
    """How many of the report datasets are absent or cannot be read back."""
    missing = 0
    for name in REPORT_NAMES:
        path = paths.get(name)
        try:
            if path is None:
                raise FileNotFoundError(name)
            read_csv_export(spark, path).columns
        except Exception:
            missing += 1
    return missing


def analysis_report(model: PaymentModel, paths: dict[str, str]) -> DataFrame:
    """The analysis layer's checks over a model and its published report datasets."""
    spark = model.payment.sparkSession
    share = analytics.top_share(model.payment, "payment_amount").select("_percent_exact").scalar()
    return quality.analysis_checks(model.payment, F.lit(missing_outputs(spark, paths)), share)


@dataclass
class RunResult:
    """What a pipeline run leaves behind."""

    checks: list[dict] = field(default_factory=list)
    status: str = "passed"
    counts: dict[str, int | None] = field(default_factory=dict)
    version: str = ""
    report_paths: dict[str, str] = field(default_factory=dict)

    def failed(self) -> bool:
        return self.status != "passed"

    def checks_frame(self, spark: SparkSession) -> DataFrame:
        rows = [tuple(r[c] for c in CHECK_REPORT_SCHEMA.names) for r in self.checks]
        return spark.createDataFrame(rows, CHECK_REPORT_SCHEMA)


def _run_layer(result: RunResult, checks: DataFrame) -> bool:
    """Collect one layer's report (a few rows) into the result; False on a critical failure."""
    rows = sorted(quality.collect_report(checks), key=lambda r: r["_pos"])
    for row in rows:
        row.pop("_pos", None)
        result.checks.append(row)
        if row["severity"] == quality.CRITICAL and not row["passed"]:
            result.status = row["check_name"]
            return False
    return True


def model_and_gates(
    wh: Warehouse, staging: DataFrame, order: Sequence[str], version: str, result: RunResult
) -> PaymentModel | None:
    """Model, final gate, publish, reports and analysis gate, stopping at a failure."""
    model = write_model(wh, build_model(staging, order), version)
    result.counts["payments"] = model.payment.count()
    result.counts["products"] = model.payment_product.count()
    final = quality.final_checks(
        staging, model.payment, model.manufacturer, model.recipient, model.payment_product
    )
    if not _run_layer(result, final):
        return model
    wh.publish(MODEL_TABLES, version)
    result.report_paths = publish_reports(wh, model, version)
    _run_layer(result, analysis_report(model, result.report_paths))
    return model


def run_payments(
    feed: DataFrame,
    wh: Warehouse,
    states: Sequence[str] = DEFAULT_STATES,
    max_records: int = DEFAULT_MAX_RECORDS,
    loaded_at: Column | None = None,
    raise_on_failure: bool = True,
) -> RunResult:
    """Slice the feed, replace staging with the slice, then check, model, check,
    report and check, stopping at the first failed critical check.

    Staging is replaced by publishing a new version; the model is published only
    after the final gate passes. Every run appends one audit row and its check
    report to the warehouse. With ``raise_on_failure`` a failed gate raises
    ``QualityGateError`` after the audit row is written.
    """
    version = new_version()
    result = RunResult(version=version)
    wanted_states(states)
    # The slice is landed as its own table: staging then starts from a plain scan
    # of at most max_records rows instead of the quota's plan.
    sliced = wh.write("raw_slice", state_quota(feed, states, max_records), version)
    counts = load_counts(sliced).first()
    result.counts.update(
        rows_read=feed.count(),
        rows_matched=counts["rows_read"],
        offered=counts["offered"],
        skipped=counts["skipped"],
    )
    staged = staging_dedup(stage_rows(sliced, batch=1, loaded_at=loaded_at), FEED_STAGING_ORDER)
    staging = wh.write("staging", staged, version)
    wh.publish(["staging"], version)
    result.counts["staged"] = staging.count()
    if _run_layer(result, quality.staging_checks(staging, states)):
        model_and_gates(wh, staging, FEED_STAGING_ORDER, version, result)
    record_run(wh, result, list(states), max_records)
    if raise_on_failure and result.failed():
        failed = result.checks[-1]
        raise quality.QualityGateError(failed["layer"], failed["check_name"], failed["observed"])
    return result


def rebuild_from_staging(
    staging: DataFrame,
    wh: Warehouse,
    order: Sequence[str] = STORED_STAGING_ORDER,
    raise_on_failure: bool = True,
) -> RunResult:
    """Rebuild the model and reports from stored staging; refuse empty staging.

    The staging gate is skipped. Tables are written as a new version and published
    only after the final gate passes. The check report joins the warehouse's history
    before a failed gate raises.
    """
    if staging.isEmpty():
        raise ValueError("staging is empty; nothing to rebuild")
    version = new_version()
    result = RunResult(version=version)
    result.counts["staged"] = staging.count()
    model_and_gates(wh, staging, order, version, result)
    append_check_history(wh, result, label="rebuild_from_staging")
    if raise_on_failure and result.failed():
        failed = result.checks[-1]
        raise quality.QualityGateError(failed["layer"], failed["check_name"], failed["observed"])
    return result


def record_run(wh: Warehouse, result: RunResult, states: list[str], max_records: int) -> None:
    """Append the run's audit row and its check report to the warehouse."""
    spark = wh.spark
    c = result.counts
    audit = spark.createDataFrame(
        [
            (
                states,
                max_records,
                c.get("rows_read"),
                c.get("rows_matched"),
                c.get("offered"),
                c.get("skipped"),
                c.get("staged"),
                c.get("payments"),
                c.get("products"),
                result.status,
            )
        ],
        AUDIT_SCHEMA,
    )
    audit.withColumn("version", F.lit(result.version)).coalesce(1).write.mode("append").parquet(
        f"{wh.root}/run_audit"
    )
    append_check_history(wh, result)


def append_check_history(wh: Warehouse, result: RunResult, label: str = "payments_run") -> None:
    """Append a run's check report, tagged with its version, to the history table."""
    if not result.checks:
        return
    frame = result.checks_frame(wh.spark).select(
        F.lit(result.version).alias("version"), F.lit(label).alias("run_label"), "*"
    )
    frame.coalesce(1).write.mode("append").parquet(f"{wh.root}/check_history")


def read_audit(wh: Warehouse) -> DataFrame:
    return wh.spark.read.parquet(f"{wh.root}/run_audit")


def read_check_history(wh: Warehouse) -> DataFrame:
    return wh.spark.read.parquet(f"{wh.root}/check_history")


def append_staging(
    wh: Warehouse,
    feed: DataFrame,
    loaded_at: Column | None = None,
) -> dict[str, int]:
    """Add one load of ``feed`` to the current staging; rows already staged win.

    The load is deduplicated first-wins on ``record_id``, then record ids that
    staging already holds are left out by an anti join, and the remaining rows are
    written as a new part of the current staging version and published. Loading
    the same feed again adds nothing. Returns the load's counts: rows read, offered,
    skipped, ``inserted`` (rows added) and ``ignored`` (usable rows not added).
    """
    current = wh.current_version("staging")
    existing = wh.read("staging")
    batch = 1
    if existing is not None:
        batch = (existing.agg(F.max("_batch")).first()[0] or 0) + 1
    counts = load_counts(feed).first()
    staged = stage_feed(feed, batch, loaded_at)
    if existing is not None:
        staged = staged.join(existing.select("record_id"), "record_id", "left_anti")
    version, part = (current[0], current[1] + 1) if current else (new_version(), 0)
    added = wh.write("staging", staged.select(*(existing.columns if existing is not None else staged.columns)), version, part)
    inserted = added.count()
    wh.publish(["staging"], version, part)
    return {
        "rows_read": counts["rows_read"],
        "offered": counts["offered"],
        "skipped": counts["skipped"],
        "inserted": inserted,
        "ignored": counts["offered"] - inserted,
    }
