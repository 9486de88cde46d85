"""Ready-to-run jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder holding the input Parquet tables
(``payment_feed``, ``payment_feed_delta``, ``staged_payments``, ``landed_files``,
``slice_requests``, ``events``) and returns a DataFrame. Jobs that write take a new warehouse folder
under the session's ``spark.checkpoint.dir`` on every call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paymart.functions.parse import parse_integer, parse_month_day_year, parse_number
from paymart.functions.text import clean
from paymart.operators import analytics, comparison, quality
from paymart.operators.model import (
    MANUFACTURER_COLUMNS,
    RECIPIENT_COLUMNS,
    admitted,
    build_model,
    latest_manufacturers,
    latest_recipients,
    manufacturer_dim,
    manufacturer_key,
    payment_fact,
    product_rows,
    product_unpivot,
    recipient_dim,
    recipient_key,
    recipient_specialties,
    rejected,
)
from paymart.operators.slicing import slice_counts as slice_counts_op
from paymart.operators.slicing import slice_request_counts as request_counts_op
from paymart.operators.slicing import state_quota as state_quota_op
from paymart.operators.staging import has_product as has_product_expr
from paymart.operators.staging import load_counts as load_counts_op
from paymart.operators.staging import STAGING_COLUMNS
from paymart.operators.staging import required_fields as required_fields_op
from paymart.operators.staging import stage_rows, staging_dedup
from paymart.plans import landing
from paymart.plans.export import export_csv, export_lines, read_csv_export
from paymart.plans.payments import (
    DEFAULT_MAX_RECORDS,
    DEFAULT_STATES,
    FEED_STAGING_ORDER,
    MODEL_TABLES,
    MONEY_COLUMNS,
    REPORT_NAMES,
    REPORT_ORDER,
    STORED_STAGING_ORDER,
    analysis_report,
    append_staging,
    feed_model,
    publish_reports,
    read_audit,
    read_check_history,
    rebuild_from_staging as rebuild_op,
    run_payments,
    stage_whole_feed,
    write_model,
)
from paymart.plans.refresh import apply_refresh
from paymart.plans.warehouse import Warehouse, new_version
from paymart.sources.feed import FEED_ORDER, column_mapping as column_mapping_op
from paymart.sources.publication import SOURCE_RECORD, check_landed_files, feed_records, read_landed_files


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table of the folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "payment_feed")


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging of one load of the whole feed (all states, no quota)."""
    return stage_whole_feed(feed(spark, data_dir))


def stored_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "staged_payments")


def _counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and row_count, counted by Spark."""
    frames = [
        df.agg(F.count("*").cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# --- typing and staging columns ------------------------------------------------


def column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 58 feed columns staging uses, under staging names, values unchanged."""
    return column_mapping_op(feed(spark, data_dir))


def type_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment and publication dates parsed from month/day/year text."""
    f = feed(spark, data_dir)
    return f.select(
        *FEED_ORDER,
        parse_month_day_year("date_of_payment").alias("date_of_payment"),
        parse_month_day_year("payment_publication_date").alias("payment_publication_date"),
    )


def type_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment amount text parsed into a double; unparseable text is NULL."""
    f = feed(spark, data_dir)
    return f.select(
        *FEED_ORDER,
        "total_amount_of_payment_usdollars",
        parse_number("total_amount_of_payment_usdollars").alias("amount"),
    )


def type_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment count and program year parsed and truncated toward zero."""
    f = feed(spark, data_dir)
    return f.select(
        *FEED_ORDER,
        parse_integer("number_of_payments_included").alias("number_of_payments"),
        parse_integer("program_year").alias("program_year"),
    )


def has_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether any of a feed row's five slots names a product."""
    f = feed(spark, data_dir)
    return f.select(*FEED_ORDER, has_product_expr(f).alias("has_product"))


def row_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality flags each usable feed row trips, in fixed order."""
    return stage_rows(feed(spark, data_dir)).select(*FEED_ORDER, "record_id", "dq_flags")


def raw_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole source row as JSON, for usable rows that carry a flag."""
    return stage_rows(feed(spark, data_dir)).select(*FEED_ORDER, "raw_payload")


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, offered, skipped and inserted by one load of the whole feed."""
    return load_counts_op(feed(spark, data_dir))


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging of the whole feed: first usable row per record id, in feed order."""
    return staging(spark, data_dir).drop("loaded_at")


def flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows per combination of quality flags."""
    return (
        staging(spark, data_dir)
        .where(F.col("dq_flags").isNotNull())
        .groupBy("dq_flags")
        .agg(F.count("*").alias("row_count"))
    )


# --- slicing ---------------------------------------------------------------------


def slice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read and rows kept per state for the default slice."""
    return slice_counts_op(feed(spark, data_dir), list(DEFAULT_STATES), DEFAULT_MAX_RECORDS)


def slice_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each stored slice request keeps per state; malformed requests rejected."""
    return request_counts_op(table(spark, data_dir, "slice_requests"), feed(spark, data_dir))


def state_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed rows the default slice keeps: the first rows of each state in feed order."""
    kept = state_quota_op(feed(spark, data_dir), list(DEFAULT_STATES), DEFAULT_MAX_RECORDS)
    return kept.select(*FEED_ORDER, "record_id", "recipient_state")


# --- model -----------------------------------------------------------------------


def manufacturer_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged payment's payer key."""
    return staging(spark, data_dir).select("record_id", manufacturer_key().alias("manufacturer_key"))


def recipient_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged payment's recipient key."""
    return staging(spark, data_dir).select("record_id", recipient_key().alias("recipient_key"))


def manufacturer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payer dimension of the whole feed."""
    return manufacturer_dim(staging(spark, data_dir), FEED_STAGING_ORDER)


def recipient_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recipient dimension of the whole feed."""
    return recipient_dim(staging(spark, data_dir), FEED_STAGING_ORDER)


def payment_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment fact of the whole feed."""
    return payment_fact(staging(spark, data_dir))


def product_unpivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product child rows of the whole feed's admitted payments."""
    return product_unpivot(staging(spark, data_dir))


def product_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows numbered slot by slot in staging order."""
    model = feed_model(feed(spark, data_dir))
    return model.payment_product.select("payment_product_id", "record_id", "product_number")


def fact_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged payments the fact rejects, with the rules they break, written aside."""
    wh = Warehouse.for_run(spark, "rejected")
    return wh.write("payment_rejected", rejected(staging(spark, data_dir)), new_version())


def recipient_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recipient's filled specialty fields as child rows."""
    fields = ["covered_recipient_specialty_1", "covered_recipient_specialty_2"]
    staged = stage_whole_feed(feed(spark, data_dir), keep=fields[1:])
    return recipient_specialties(staged, FEED_STAGING_ORDER, fields)


def final_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the five model tables from the whole feed; row counts."""
    wh = Warehouse.for_run(spark, "model")
    version = new_version()
    staged = wh.write("staging", staging(spark, data_dir), version)
    model = write_model(wh, build_model(staged, FEED_STAGING_ORDER), version)
    wh.publish(["staging", *MODEL_TABLES], version)
    return _counts(model.tables())


def _refresh_staging(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stage_whole_feed(table(spark, data_dir, name))


def _latest_upsert(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Store the dimension of the feed, then apply the refresh and publish it."""
    latest = latest_recipients if kind == "recipient" else latest_manufacturers
    key = "recipient_id" if kind == "recipient" else "manufacturer_id"
    wh = Warehouse.for_run(spark, f"{kind}-upsert")
    first = new_version()
    wh.write(kind, latest(_refresh_staging(spark, data_dir, "payment_feed"), FEED_STAGING_ORDER), first)
    wh.publish([kind], first)
    refresh = latest(_refresh_staging(spark, data_dir, "payment_feed_delta"), FEED_STAGING_ORDER)
    refresh = wh.write("refresh", refresh, new_version())
    wh.merge({kind: refresh}, refresh.select(key))
    return wh.read(kind)


def dimension_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipient dimension kept up to date by the later refresh."""
    return _latest_upsert(spark, data_dir, "recipient").select(*RECIPIENT_COLUMNS)


def manufacturer_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer dimension kept up to date by the later refresh."""
    return _latest_upsert(spark, data_dir, "manufacturer").select(*MANUFACTURER_COLUMNS)


# --- reports ---------------------------------------------------------------------


def top_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    m = feed_model(feed(spark, data_dir))
    return analytics.top_manufacturers(m.payment, m.manufacturer)


def payment_by_nature(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.payment_by_nature(feed_model(feed(spark, data_dir)).payment)


def _stored_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The amounts of the feed's payments, written once for measures that read them several times."""
    amounts = feed_model(feed(spark, data_dir)).payment.select("payment_amount")
    return Warehouse.for_run(spark, "amounts").write("amounts", amounts, new_version())


def payment_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.payment_concentration(_stored_amounts(spark, data_dir))


def payment_concentration_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-1% concentration from one bucket histogram, within 0.02% of exact."""
    return analytics.payment_concentration(_stored_amounts(spark, data_dir), exact=False)


def event_value_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-1% concentration of the event stream's values."""
    return analytics.top_share(table(spark, data_dir, "events"), "value").drop("_percent_exact")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top products straight from staging: amounts ride along with the product slots."""
    amount = "total_amount_of_payment_usdollars"
    products = product_rows(admitted(staging(spark, data_dir)), keep=[amount])
    return analytics.top_products_of(products.withColumnRenamed(amount, "payment_amount"))


def top_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    m = feed_model(feed(spark, data_dir))
    return analytics.top_specialties(m.payment, m.recipient)


def specialty_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.specialty_series(top_specialties(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.amount_histogram(feed_model(feed(spark, data_dir)).payment)


def result_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment-by-nature written as CSV; the written lines read back."""
    wh = Warehouse.for_run(spark, "export")
    path = f"{wh.root}/payment_by_nature"
    result = analytics.payment_by_nature(feed_model(feed(spark, data_dir)).payment)
    export_csv(result, path, MONEY_COLUMNS["payment_by_nature"], REPORT_ORDER["payment_by_nature"])
    return export_lines(spark, path)


def report_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven report datasets of the whole feed's model, check and gate them."""
    wh = Warehouse.for_run(spark, "reports")
    version = new_version()
    staged = wh.write("staging", staging(spark, data_dir), version)
    model = write_model(wh, build_model(staged, FEED_STAGING_ORDER), version)
    paths = publish_reports(wh, model, version)
    quality.gate(quality.collect_report(analysis_report(model, paths)))
    return _counts({name: read_csv_export(spark, paths[name]) for name in REPORT_NAMES}).select(
        F.col("table_name").alias("dataset"), "row_count"
    )


# --- checks ----------------------------------------------------------------------


def check_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical raw check: every feed row has a record id."""
    f = feed(spark, data_dir)
    return quality.check_count(f, "raw", "raw.record_id not null", clean("record_id").isNull()).drop("_pos")


def check_zero_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical raw check: no record id occurs on more than one feed row."""
    f = feed(spark, data_dir)
    ids = f.select(clean("record_id").alias("record_id")).where(F.col("record_id").isNotNull())
    repeated = ids.groupBy("record_id").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    return quality.check_zero_rows(repeated, "raw", "raw.record_id unique").drop("_pos")


def check_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning raw check: feed rows without a payer id."""
    f = feed(spark, data_dir)
    return quality.check_warning(f, "raw", "raw.manufacturer id present", clean("payer_id").isNull()).drop(
        "_pos"
    )


def _default_slice_staging(spark: SparkSession, data_dir: str, wh: Warehouse) -> DataFrame:
    """Staging replaced by the default slice (TX and NY, 250,000 records)."""
    version = new_version()
    sliced = wh.write(
        "raw_slice",
        state_quota_op(feed(spark, data_dir), list(DEFAULT_STATES), DEFAULT_MAX_RECORDS),
        version,
    )
    staged = staging_dedup(stage_rows(sliced), FEED_STAGING_ORDER)
    out = wh.write("staging", staged, version)
    wh.publish(["staging"], version)
    return out


def staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging layer's checks on the default slice."""
    wh = Warehouse.for_run(spark, "staging-checks")
    staged = _default_slice_staging(spark, data_dir, wh)
    return quality.staging_checks(staged, list(DEFAULT_STATES)).drop("_pos")


def _stored_model(spark: SparkSession, data_dir: str, name: str):
    wh = Warehouse.for_run(spark, name)
    version = new_version()
    staged = stored_staging(spark, data_dir)
    return wh, version, staged, write_model(wh, build_model(staged, STORED_STAGING_ORDER), version)


def final_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final layer's checks on the model rebuilt from stored staging."""
    _, _, staged, m = _stored_model(spark, data_dir, "final-checks")
    return quality.final_checks(staged, m.payment, m.manufacturer, m.recipient, m.payment_product).drop("_pos")


def analysis_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis layer's checks on reports of the model rebuilt from stored staging."""
    wh, version, _, m = _stored_model(spark, data_dir, "analysis-checks")
    paths = publish_reports(wh, m, version)
    return analysis_report(m, paths).drop("_pos")


def staging_fact_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows against fact rows for the whole feed."""
    staged = staging(spark, data_dir)
    n_staged = staged.agg(F.count("*")).scalar()
    return payment_fact(staged).agg(F.count("*").alias("fact_rows")).select(
        n_staged.alias("staging_rows"),
        "fact_rows",
        (n_staged - F.col("fact_rows")).alias("difference"),
        (n_staged == F.col("fact_rows")).alias("passed"),
    )


def orphan_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh payments whose keys have no row in dimensions built from stored staging."""
    payments = payment_fact(staging(spark, data_dir))
    stored = stored_staging(spark, data_dir)
    mdim = manufacturer_dim(stored, STORED_STAGING_ORDER)
    rdim = recipient_dim(stored, STORED_STAGING_ORDER)
    base = spark.range(1)
    m = quality.orphans(payments, "manufacturer_id", mdim, "manufacturer_id")
    r = quality.orphans(payments, "recipient_id", rdim, "recipient_id")
    rows = F.array(
        F.struct(F.lit("manufacturer_id").alias("fk"), m.cast("long").alias("orphans")),
        F.struct(F.lit("recipient_id").alias("fk"), r.cast("long").alias("orphans")),
    )
    return base.select(F.inline(rows))


def _run_default(spark: SparkSession, data_dir: str, wh: Warehouse):
    return run_payments(feed(spark, data_dir), wh, raise_on_failure=False)


def payments_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main entry point with its defaults; the report rows of every check that ran."""
    wh = Warehouse.for_run(spark, "payments-run")
    return _run_default(spark, data_dir, wh).checks_frame(spark)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first failed critical check of a default run (no row when all pass)."""
    wh = Warehouse.for_run(spark, "quality-gate")
    result = _run_default(spark, data_dir, wh)
    frame = result.checks_frame(spark)
    if not result.failed():
        return frame.where(F.lit(False)).select("layer", "check_name", "observed")
    return frame.where(F.col("check_name") == result.status).select("layer", "check_name", "observed")


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit row a default run appends."""
    wh = Warehouse.for_run(spark, "run-audit")
    _run_default(spark, data_dir, wh)
    return read_audit(wh).drop("version")


def rebuild_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the model and reports from stored staging; row counts of the written tables."""
    wh = Warehouse.for_run(spark, "rebuild")
    rebuild_op(stored_staging(spark, data_dir), wh)
    return _counts({name: wh.read(name) for name in MODEL_TABLES})


def check_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check reports of a default run and a rebuild, kept side by side over time."""
    wh = Warehouse.for_run(spark, "check-history")
    _run_default(spark, data_dir, wh)
    rebuild_op(stored_staging(spark, data_dir), wh, raise_on_failure=False)
    history = read_check_history(wh)
    return history.select(
        F.dense_rank().over(Window.orderBy("version")).alias("run_number"),
        "run_label",
        "layer",
        "check_name",
        "severity",
        "observed",
        "expected",
        "passed",
    )


def raw_landing_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the whole feed append-only by program year and state; rows per partition."""
    wh = Warehouse.for_run(spark, "raw-landing")
    path = f"{wh.root}/raw"
    f = feed(spark, data_dir)
    landing.land_raw(f, path)
    return landing.partition_counts(spark, path, landing.layer_schema(f))



def staging_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into empty staging, then add the later refresh; counts per load."""
    wh = Warehouse.for_run(spark, "staging-append")
    loads = [
        ("payment_feed", append_staging(wh, feed(spark, data_dir))),
        ("payment_feed_delta", append_staging(wh, table(spark, data_dir, "payment_feed_delta"))),
    ]
    staged = wh.read("staging")
    per_batch = staged.groupBy("_batch").agg(F.count("*").alias("staged_rows"))
    loads_df = spark.createDataFrame(
        [
            (i + 1, name, c["rows_read"], c["offered"], c["skipped"], c["inserted"], c["ignored"])
            for i, (name, c) in enumerate(loads)
        ],
        "_batch long, source string, rows_read long, offered long, skipped long, inserted long, ignored long",
    )
    return loads_df.join(per_batch, "_batch", "left").withColumnRenamed("_batch", "batch")


# --- landed files, refreshes and comparisons ---------------------------------------


def required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed rows a load can use: those with a record id and a readable amount."""
    return required_fields_op(feed(spark, data_dir))


def staging_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging replaced by exactly the default slice of the feed."""
    wh = Warehouse.for_run(spark, "staging-refresh")
    _default_slice_staging(spark, data_dir, wh)
    return wh.read("staging").select(*STAGING_COLUMNS)


def _publication_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable records of the landed files as staging rows."""
    records = feed_records(read_landed_files(table(spark, data_dir, "landed_files")))
    return stage_rows(records, source_record=SOURCE_RECORD)


def publication_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The publication's landed CSV files loaded into staging."""
    wh = Warehouse.for_run(spark, "publication-load")
    version = new_version()
    wh.write("staging", staging_dedup(_publication_rows(spark, data_dir), FEED_STAGING_ORDER), version)
    wh.publish(["staging"], version)
    return wh.read("staging").select(*[c for c in STAGING_COLUMNS if c != "raw_payload"])


def source_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file checked against the source's columns; files that can't be loaded are set aside."""
    wh = Warehouse.for_run(spark, "source-contract")
    version = new_version()
    files = table(spark, data_dir, "landed_files")
    checks = wh.write("file_checks", check_landed_files(read_landed_files(files)), version)
    wh.write("rejected_files", files.join(checks.where("NOT accepted"), "file_name", "left_semi"), version)
    wh.publish(["file_checks", "rejected_files"], version)
    return checks


def program_year_comparison(
    spark: SparkSession, data_dir: str, earlier: int = 2024, later: int = 2025
) -> DataFrame:
    """What every payer paid in two program years, the earlier publication's rows counting first."""
    rows = _publication_rows(spark, data_dir).unionByName(stage_rows(feed(spark, data_dir), batch=2))
    payments = payment_fact(staging_dedup(rows, ["_batch", *FEED_STAGING_ORDER]))
    return comparison.program_year_comparison(payments, earlier, later)


def change_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the refresh's declared change types are true."""
    return comparison.change_type_audit(
        staging(spark, data_dir), _refresh_staging(spark, data_dir, "payment_feed_delta")
    )


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's stored payments after the later refresh was applied to them."""
    wh = Warehouse.for_run(spark, "incremental-refresh")
    version = new_version()
    staged = wh.write("staging", staging(spark, data_dir), version)
    write_model(wh, build_model(staged, FEED_STAGING_ORDER), version)
    wh.publish(["staging", *MODEL_TABLES], version)
    apply_refresh(wh, table(spark, data_dir, "payment_feed_delta"))
    return wh.read("payment")
