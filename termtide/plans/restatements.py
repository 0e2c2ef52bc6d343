"""Restate the shares and ranks of loaded windows by recomputing them from the search log.

The new rows are compared with each existing table, and only the start dates that differ are
written. The jobs are therefore idempotent, and rerunning an interrupted job completes it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtide.functions.dates import DateRange
from termtide.model import RANK_GROUP, STAGING_SCHEMA, WINDOW, Terms
from termtide.operators.keys import find_new_rows
from termtide.operators.ranking import rank_pulls, rank_terms
from termtide.operators.reshape import rename_geoname_to_country, unpivot_terms
from termtide.operators.searches import to_shares, weekly_counts, window_counts
from termtide.plans import runs, steps
from termtide.plans.maintenance import differing_dates
from termtide.quality.checks import CheckResult
from termtide.session import partitioned_io
from termtide.sources.tables import Table
from termtide.sources.warehouse import Warehouse
from termtide.workspace import materialize

logger = logging.getLogger(__name__)

ALL_WEEKS = DateRange(date.min, date.max)


@dataclass(frozen=True)
class MigrationResult:
    """The warehouse with its extended term list, the restated wide rows and the check results."""

    warehouse: Warehouse
    restated: DataFrame
    checks: dict[str, CheckResult]


def repull(
    warehouse: Warehouse,
    search_log: DataFrame,
    windows: DateRange | DataFrame | Sequence[str] = ALL_WEEKS,
    pull_date: date | None = None,
) -> DataFrame:
    """Reload a range's full weeks, or manual requests, into all layers; return the pulled rows.

    New or changed rows are appended to raw, which keeps its earlier pulls. Unlike other loads,
    this overwrites the existing shares in staging and final.
    """
    if isinstance(windows, DateRange):
        searches = search_log.filter(windows.whole_weeks().holds("searched_at"))
        counts = weekly_counts(searches, warehouse.terms)
    else:
        requested_windows, _ = runs.manual_windows(warehouse, windows)
        searches = search_log.filter(
            runs.get_date_span(requested_windows).holds("searched_at")
        )
        counts = window_counts(searches, requested_windows, warehouse.terms)
    return _restate(warehouse.ensure(), counts, pull_date)


def add_terms(
    warehouse: Warehouse,
    search_log: DataFrame,
    labels: Sequence[str],
    *,
    run_date: date | None = None,
    strict: bool = False,
) -> MigrationResult:
    """Add terms to the loaded history and restate each window in final with a listed-term search.

    Raw gets a share column per new term, which is null for existing rows. Windows with no such
    search are unchanged. All subsequent jobs on these tables must use the extended term list.
    """
    terms = Terms(
        dict.fromkeys([*warehouse.terms.labels, *labels]), warehouse.terms.demoted.label
    )
    extended = warehouse.with_terms(terms)
    for table in (extended.raw, extended.rejected):
        table.add_missing_columns()

    initialized = extended.ensure()
    windows = initialized.final.read().select(
        F.col("country").alias("geoname"), *WINDOW
    )
    restated = _restate(
        initialized,
        window_counts(search_log, windows, terms, listed_only=True),
        run_date,
    )
    return MigrationResult(
        extended, restated, runs.check_layers(initialized, strict=strict)
    )


def _restate(
    warehouse: Warehouse, counts: DataFrame, run_date: date | None
) -> DataFrame:
    with partitioned_io(warehouse.spark):
        shares = materialize(
            warehouse.staging.arrange(to_shares(counts, warehouse.terms))
        )
        dates = warehouse.raw.partitions_of(shares)
        partition_filter = warehouse.raw.in_partitions(dates)
        steps.extract_changed_shares(warehouse, shares, partition_filter, run_date)
        for table in (warehouse.staging, warehouse.final):
            _merge(table, rename_geoname_to_country(shares), dates, warehouse.terms)
    return shares


def _merge(table: Table, pulls: DataFrame, dates: set[date], terms: Terms) -> None:
    """Upsert the listed terms in the pulled windows, ranking them alongside any unlisted terms.

    The pulls are already partitioned for writing and join to the table on one key per window.
    Long-format rows are shuffled only to handle unlisted terms and windows that were not pulled.
    """
    existing_dates = dates & table.partitions()
    if dates - existing_dates:
        new_pulls = pulls.filter(table.in_partitions(dates - existing_dates))
        table.append(rank_pulls(new_pulls, terms), arranged=True)
    if not existing_dates:
        return

    join_keys = list(RANK_GROUP)
    pulls = pulls.filter(table.in_partitions(existing_dates))
    existing = table.read(existing_dates)
    unmatched = materialize(
        existing.select(*join_keys).distinct().join(pulls, join_keys, "left_anti")
    )
    unlisted = find_new_rows(
        existing.filter(~F.col("search_term").isin(terms.labels)), unmatched, join_keys
    )
    unlisted = materialize(unlisted.select(*STAGING_SCHEMA.names))
    if "rank" not in table.schema.names:
        merged = unpivot_terms(pulls, terms).union(table.arrange(unlisted))
    elif unlisted.isEmpty():
        merged = rank_pulls(pulls, terms)
    else:
        mixed = pulls.join(
            unlisted.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        merged = rank_pulls(
            table.arrange(find_new_rows(pulls, unlisted, join_keys)), terms
        ).unionByName(
            rank_terms(unpivot_terms(mixed, terms).union(unlisted), terms, by_date=True)
        )

    if partial_dates := table.partitions_of(unmatched):
        candidates = table.read(partial_dates)
        same_window = [
            candidates[column].eqNullSafe(unmatched[column]) for column in join_keys
        ]
        retained = candidates.join(unmatched, same_window, "left_semi")
        merged = merged.unionByName(materialize(table.arrange(retained)))

    if stale_dates := differing_dates(table, merged, existing):
        table.rewrite(
            merged.filter(table.in_partitions(stale_dates)), stale_dates, True
        )
    logger.info("restated %d dates of %s", len(stale_dates), table.name)
