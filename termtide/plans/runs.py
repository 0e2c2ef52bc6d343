"""End-to-end runs: extract into raw, promote to staging and final, then check for duplicates.

The runs differ only in their extract step. Promotion continues even if the extract fails. Checks
run last and do not roll back writes. With ``strict``, a failed check raises after it is reported.
Each run forwards any additional ``options`` to :func:`run_load`.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtide.functions.dates import DateRange, in_scope
from termtide.model import RAW_KEY
from termtide.operators.searches import (
    counts_as_of_trigger,
    to_shares,
    weekly_counts,
    window_counts,
)
from termtide.plans import steps
from termtide.plans.ledger import Ledger
from termtide.plans.steps import ExtractResult
from termtide.quality.checks import (
    CheckResult,
    DuplicateStats,
    find_duplicates,
    report_checks,
)
from termtide.quality.inspection import InspectionResult, inspect_layer
from termtide.session import local_table, partitioned_io
from termtide.sources.run_requests import (
    REQUEST_SCHEMA,
    validate_configurations,
    scheduled_week,
)
from termtide.sources.warehouse import Warehouse
from termtide.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """The number of rows a run added to each layer, and each layer's check result."""

    extracted: ExtractResult
    staged: int
    ranked: int
    checks: dict[str, CheckResult]

    @property
    def passed(self) -> bool:
        return all(check.passed for check in self.checks.values())


class ExtractError(RuntimeError):
    """Raised when the extract fails. Existing raw data was still promoted; see ``report``."""

    def __init__(self, report: RunReport):
        super().__init__(f"the extract failed; the rest of the run completed: {report}")
        self.report = report


def run_load(
    warehouse: Warehouse,
    extract: Callable[[], ExtractResult] = ExtractResult,
    *,
    scope: DateRange | None = None,
    incremental: bool = False,
    strict: bool = False,
) -> RunReport:
    """Run ``extract``, then promote and check. Omit ``extract`` to resume an interrupted run.

    By default, all of raw is promoted and all three tables are checked. An ``incremental`` run
    gives the same result but skips start dates that the ledger shows as unchanged. ``scope``
    limits the run to a range of start dates, so a long history can be loaded in batches.
    """
    extracted, extract_error = ExtractResult(), None
    try:
        extracted = extract()
    except Exception as error:
        logger.exception("the extract failed; promoting what raw already holds")
        extract_error = error

    warehouse = warehouse.ensure()
    ledger = Ledger(warehouse) if incremental else None
    partition_filter = in_scope(scope) & ledger.is_due() if ledger else in_scope(scope)
    staged_count = steps.load_staging(warehouse, partition_filter)
    ranked_count = steps.load_final(warehouse, partition_filter)
    duplicates = _find_duplicates(warehouse, partition_filter)
    if ledger:
        duplicates = ledger.settle(duplicates)

    duplicates = [
        stats for stats in duplicates if scope is None or stats.start_date in scope
    ]
    checks = report_checks(
        warehouse.layers, duplicates, strict=strict and extract_error is None
    )
    report = RunReport(extracted, staged_count, ranked_count, checks)
    if extract_error is not None:
        raise ExtractError(report) from extract_error
    return report


def check_layers(
    warehouse: Warehouse, *, scope: DateRange | None = None, strict: bool = False
) -> dict[str, CheckResult]:
    """Run and log the duplicate checks for raw, staging and final, ignoring the ledger."""
    duplicates = _find_duplicates(warehouse, in_scope(scope))
    return report_checks(warehouse.layers, duplicates, strict=strict)


def run_stepwise(
    warehouse: Warehouse, *, scope: DateRange | None = None, strict: bool = False
) -> list[InspectionResult]:
    """Inspect raw, load and inspect staging, then load and inspect final.

    With ``strict``, any data quality issue in a layer aborts the run before the next step.
    """
    partition_filter = in_scope(scope)
    results = inspect_layer(warehouse, "raw", scope=scope, strict=strict)
    steps.load_staging(warehouse, partition_filter)
    results += inspect_layer(warehouse, "staging", scope=scope, strict=strict)
    steps.load_final(warehouse, partition_filter)
    return results + inspect_layer(warehouse, "final", scope=scope, strict=strict)


def run_weekly(warehouse: Warehouse, snapshot_rows: DataFrame, **options) -> RunReport:
    """Run the weekly load on the pending snapshot rows."""
    return run_load(
        warehouse, lambda: steps.extract_snapshots(warehouse, snapshot_rows), **options
    )


def run_backfill(
    warehouse: Warehouse,
    search_log: DataFrame,
    since: date | None = None,
    until: date | None = None,
    *,
    run_date: date | None = None,
    **options,
) -> RunReport:
    """Backfill every full week between two dates from the search log, for the warehouse's terms.

    The log is scanned once, with the same result as a separate run per week. An omitted bound
    leaves that end of the range open.
    """
    weeks = DateRange(since or date.min, until or date.max).whole_weeks()
    counts = weekly_counts(
        search_log.filter(weeks.holds("searched_at")), warehouse.terms
    )
    return run_load(
        warehouse,
        lambda: steps.extract_counts(warehouse, counts, weeks, run_date),
        **options,
    )


def run_manual(
    warehouse: Warehouse,
    search_log: DataFrame,
    requests: DataFrame | Sequence[str],
    *,
    run_date: date | None = None,
    **options,
) -> RunReport:
    """Load manually requested date ranges from the search log, each as its own window.

    ``requests`` holds JSON configurations, as strings or a DataFrame with ``run_id`` and ``conf``.
    They are validated before loading, and rejected requests are written to a side table.
    Requests without settings are treated as scheduled and skipped. If a window is requested
    again, only rows with changed shares are appended to raw.
    """

    def extract() -> ExtractResult:
        windows, rejected_count = manual_windows(warehouse, requests)
        span = get_date_span(windows)
        counts = window_counts(
            search_log.filter(span.holds("searched_at")), windows, warehouse.terms
        )
        shares = to_shares(counts, warehouse.terms)
        result = steps.extract_changed_shares(
            warehouse, shares, in_scope(span), run_date
        )
        return ExtractResult(result.appended, rejected_count)

    return run_load(warehouse, extract, **options)


def run_scheduled(
    warehouse: Warehouse, search_log: DataFrame, requests: DataFrame, **options
) -> RunReport:
    """Load each scheduled request's week from the search log as of its trigger time.

    ``requests`` has ``run_id``, ``triggered_at`` and ``conf``. Requests without settings count as
    scheduled; the rest are written to a side table. Every pull is appended to raw with its trigger
    date as the batch date. Staging gets the earliest pull for each region and week, as if the
    requests had run sequentially.
    """
    terms, staged_counts = warehouse.terms, []

    def extract() -> ExtractResult:
        configs = requests.select("run_id", "triggered_at", "conf")
        validated = materialize(validate_configurations(configs))
        rejected_count = warehouse.unscheduled.ensure().append_unseen(
            validated.filter("status != 'scheduled'")
        )
        scheduled = validated.filter("status = 'scheduled'").select(
            "run_id", "triggered_at", scheduled_week().alias("start_date")
        )
        span = get_date_span(
            scheduled.withColumn("end_date", F.date_add("start_date", 7))
        )
        with partitioned_io(warehouse.spark):
            counts = counts_as_of_trigger(
                search_log.filter(span.holds("searched_at")), scheduled, terms
            )
            shares = to_shares(counts, terms).withColumn(
                "batch_date", F.to_date("triggered_at")
            )
            pulls = materialize(shares)
        first_pull = F.min(
            F.struct("triggered_at", "batch_date", *terms.columns)
        ).alias("_first")
        earliest = pulls.groupBy(*RAW_KEY).agg(first_pull).select(*RAW_KEY, "_first.*")
        # Write staging before raw. Otherwise, after a failure between the two writes, the next run
        # would promote the latest pulls instead of the earliest.
        staged_counts.append(steps.insert_shares(warehouse, earliest, in_scope(span)))
        return steps.log_extract(
            warehouse,
            ExtractResult(warehouse.raw.ensure().append(pulls), rejected_count),
        )

    report = run_load(warehouse, extract, **options)
    return replace(report, staged=report.staged + sum(staged_counts))


def run_rebuild(warehouse: Warehouse, *, strict: bool = False) -> RunReport:
    """Run a full refresh: drop staging and final, and rebuild both from the latest raw pulls."""
    if not warehouse.raw.exists():
        raise ValueError(
            f"nothing to rebuild from: there is no table {warehouse.raw.name}"
        )
    # Drop final first, so a failure between the drops never leaves stale ranks with new shares.
    warehouse.final.drop()
    warehouse.staging.drop()
    return run_load(warehouse, strict=strict)


def manual_windows(
    warehouse: Warehouse, requests: DataFrame | Sequence[str]
) -> tuple[DataFrame, int]:
    """Return valid manual requests with their windows, and the number of new rejections recorded."""
    if not isinstance(requests, DataFrame):
        requests = local_table(
            warehouse.spark, enumerate(requests, start=1), REQUEST_SCHEMA
        )
    validated = materialize(
        validate_configurations(requests.select(*REQUEST_SCHEMA.names))
    )
    rejected = validated.filter("status NOT IN ('scheduled', 'manual')")
    if count := rejected.count():
        logger.warning("refused %d requests; see %s", count, warehouse.refused.name)
    return validated.filter(
        "status = 'manual'"
    ), warehouse.refused.ensure().append_unseen(rejected)


def get_date_span(windows: DataFrame) -> DateRange:
    """Return the range from the earliest start to the latest end; empty if there are no windows."""
    start, end = windows.agg(F.min("start_date"), F.max("end_date")).first()
    return DateRange(start or date.min, end or date.min)


def _find_duplicates(
    warehouse: Warehouse, partition_filter: Column
) -> list[DuplicateStats]:
    tables = warehouse.layers.items()
    layers = {
        layer: table.recovered().read().filter(partition_filter)
        for layer, table in tables
    }
    return find_duplicates(warehouse.terms, **layers)
