"""Data-quality checks that produce report rows, and the gate that stops a run.

A check is a ``Check``: a name, a severity, an observed value (a one-row aggregate
expression) and a pass rule. Checks of one table are fused into a single
aggregation, so a layer costs one pass per table instead of one per check; the
report is then unpivoted into rows
``(layer, check_name, severity, observed, expected, passed)`` in check order.
Violating rows are only ever counted, never collected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.money import amount_sums, join_parts, round_money
from paymart.functions.text import clean

CRITICAL = "critical"
WARNING = "warning"
INFO = "info"

class QualityGateError(ValueError):
    """A critical check failed; the message names it."""

    def __init__(self, layer: str, check_name: str, observed: float | None):
        self.layer = layer
        self.check_name = check_name
        self.observed = observed
        super().__init__(f"[FAIL] {check_name}: observed {observed}")


@dataclass(frozen=True)
class Check:
    """One check: its observed value is a scalar Column over a one-row frame."""

    name: str
    severity: str
    observed: Column
    expected: str = "0"
    rule: Callable[[Column], Column] | None = None

    def passed(self, observed: Column) -> Column:
        if self.severity == INFO:
            return F.lit(True)
        if self.rule is not None:
            return F.coalesce(self.rule(observed), F.lit(False))
        return F.coalesce(observed == F.lit(0), F.lit(False))


def report(base: DataFrame, layer: str, checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` over the one-row frame ``base`` into report rows, in order.

    A check's observed value may name a column of ``base`` (a fused aggregate) or be
    a scalar subquery over another table. Rows carry their position as ``_pos``.
    """
    rows = []
    for pos, check in enumerate(checks, start=1):
        observed = check.observed.cast("double")
        rows.append(
            F.struct(
                F.lit(layer).alias("layer"),
                F.lit(check.name).alias("check_name"),
                F.lit(check.severity).alias("severity"),
                observed.alias("observed"),
                F.lit(check.expected).alias("expected"),
                check.passed(observed).alias("passed"),
                F.lit(pos).alias("_pos"),
            )
        )
    return base.select(F.inline(F.array(*rows)))



def count_rows(df: DataFrame, predicate: Column) -> Column:
    """Scalar: rows of ``df`` where ``predicate`` holds."""
    return df.agg(F.count_if(F.coalesce(predicate, F.lit(False)))).scalar()


def duplicated_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Scalar: key values carried by more than one row (keys, not rows)."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .where(F.col("_rows") > 1)
        .agg(F.count("*"))
        .scalar()
    )


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> Column:
    """Scalar: child rows whose non-NULL key has no parent row.

    Rows are counted per key first, so a key with a large share of them joins as one row.
    """
    keys = parent.select(F.col(pk).alias(fk))
    return (
        child.where(F.col(fk).isNotNull())
        .groupBy(fk)
        .agg(F.count("*").alias("_rows"))
        .join(keys, fk, "left_anti")
        .agg(F.coalesce(F.sum("_rows"), F.lit(0)))
        .scalar()
    )


def check_count(df: DataFrame, layer: str, name: str, violation: Column, expected: int = 0) -> DataFrame:
    """A critical check: rows of ``df`` matching ``violation`` must number ``expected``."""
    base = df.agg(F.count_if(F.coalesce(violation, F.lit(False))).alias("_observed"))
    check = Check(
        name,
        CRITICAL,
        F.col("_observed"),
        str(expected),
        rule=lambda observed: observed == F.lit(float(expected)),
    )
    return report(base, layer, [check])


def check_zero_rows(violations: DataFrame, layer: str, name: str) -> DataFrame:
    """A critical check that a violation query returns no rows; reports how many."""
    base = violations.agg(F.count("*").alias("_observed"))
    return report(base, layer, [Check(name, CRITICAL, F.col("_observed"))])


def check_warning(df: DataFrame, layer: str, name: str, violation: Column) -> DataFrame:
    """A warning: counts rows matching ``violation``; never stops a run."""
    base = df.agg(F.count_if(F.coalesce(violation, F.lit(False))).alias("_observed"))
    return report(base, layer, [Check(name, WARNING, F.col("_observed"))])


def _blank(c: str) -> Column:
    return clean(c).isNull()


def staging_checks(staging: DataFrame, states: Sequence[str]) -> DataFrame:
    """The staging layer's seven checks, in order.

    Row-level counts are one fused aggregation over staging; uniqueness is a second
    aggregation on ``record_id``.
    """
    wanted = [s.upper() for s in states if s is not None]
    state = F.col("recipient_state")
    fused = staging.agg(
        F.count_if(_blank("record_id")).alias("id_missing"),
        F.count_if(
            F.col("total_amount_of_payment_usdollars").isNull()
            | (F.col("total_amount_of_payment_usdollars") < 0)
        ).alias("amount_bad"),
        F.count_if(state.isNull() | ~state.isin(wanted)).alias("state_bad"),
        F.count_if(_blank("manufacturer_id")).alias("mfr_missing"),
        F.count_if(
            _blank("covered_recipient_profile_id") & _blank("teaching_hospital_id")
        ).alias("recipient_unbuildable"),
        F.count("dq_flags").alias("flagged"),
    )
    checks = [
        Check("staging.record_id not null", CRITICAL, F.col("id_missing")),
        Check("staging.record_id unique", CRITICAL, duplicated_keys(staging, ["record_id"])),
        Check(
            "staging.amount present and non-negative",
            CRITICAL,
            F.col("amount_bad"),
        ),
        Check("staging.state in selected", CRITICAL, F.col("state_bad")),
        Check("staging.manufacturer id present", WARNING, F.col("mfr_missing")),
        Check(
            "staging.recipient key buildable",
            WARNING,
            F.col("recipient_unbuildable"),
        ),
        Check("staging.flagged rows", INFO, F.col("flagged")),
    ]
    return report(fused, "staging", checks)


def final_checks(
    staging: DataFrame,
    payment: DataFrame,
    manufacturer: DataFrame,
    recipient: DataFrame,
    payment_product: DataFrame,
) -> DataFrame:
    """The final layer's seven critical checks, in order."""
    amount = F.col("payment_amount")
    fused = payment.agg(
        F.count("*").alias("payments"),
        F.count_if(amount.isNull() | (amount < 0)).alias("amount_bad"),
    )
    checks = [
        Check(
            "final.payment count matches staging",
            CRITICAL,
            staging.agg(F.count("*")).scalar() - F.col("payments"),
        ),
        Check("final.payment record_id unique", CRITICAL, duplicated_keys(payment, ["record_id"])),
        Check(
            "final.payment amount valid",
            CRITICAL,
            F.col("amount_bad"),
        ),
        Check(
            "final.no orphan manufacturer fk",
            CRITICAL,
            orphans(payment, "manufacturer_id", manufacturer, "manufacturer_id"),
        ),
        Check(
            "final.no orphan recipient fk",
            CRITICAL,
            orphans(payment, "recipient_id", recipient, "recipient_id"),
        ),
        Check(
            "final.product_number in range",
            CRITICAL,
            count_rows(payment_product, ~F.col("product_number").between(1, 5)),
        ),
        Check(
            "final.payment_product unique",
            CRITICAL,
            duplicated_keys(payment_product, ["record_id", "product_number"]),
        ),
    ]
    return report(fused, "final", checks)


def analysis_checks(payment: DataFrame, missing_outputs: Column, concentration_percent: Column) -> DataFrame:
    """The analysis layer's three critical checks, in order.

    ``missing_outputs`` counts report datasets that are absent or unreadable;
    ``concentration_percent`` is the unrounded top-1% share.
    """
    sums = join_parts(amount_sums(payment, [], "payment_amount"), [])
    fused = sums.select(F.coalesce(round_money(F.col("_total")), F.lit(0.0)).alias("total"))
    checks = [
        Check("analysis.outputs present", CRITICAL, missing_outputs),
        Check(
            "analysis.total positive",
            CRITICAL,
            F.col("total"),
            "> 0",
            rule=lambda observed: observed > 0,
        ),
        Check(
            "analysis.concentration in range",
            CRITICAL,
            concentration_percent,
            "0-100",
            rule=lambda observed: observed.between(0, 100),
        ),
    ]
    return report(fused, "analysis", checks)


def first_failure(checks_report: DataFrame) -> DataFrame:
    """The first failed critical row of a report (no row when none failed).

    Report rows carry their position in ``_pos``; the report is a handful of rows.
    """
    return (
        checks_report.where((F.col("severity") == CRITICAL) & ~F.col("passed"))
        .orderBy("_pos")
        .limit(1)
        .select("layer", "check_name", "observed")
    )


def collect_report(checks_report: DataFrame) -> list[dict]:
    """Bring a check report (a few rows per layer) to the driver, in order."""
    return [row.asDict() for row in checks_report.collect()]


def gate(rows: list[dict]) -> None:
    """Raise ``QualityGateError`` for the first failed critical row."""
    for row in rows:
        if row["severity"] == CRITICAL and not row["passed"]:
            raise QualityGateError(row["layer"], row["check_name"], row["observed"])
