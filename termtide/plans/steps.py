"""Load steps: source to raw, raw to staging, and staging to final.

Each step creates its target table if needed and can run independently. Staging and final are
insert-only: a key is written once and never updated, so loading them is idempotent.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtide.functions.dates import DateRange
from termtide.model import RAW_KEY, STAGING_KEY
from termtide.operators.keys import find_new_rows, find_mismatched_partitions
from termtide.operators.matching import find_unstaged_rows
from termtide.operators.pulls import get_changed_pulls, get_latest_pulls
from termtide.operators.ranking import rank_terms
from termtide.operators.searches import to_shares
from termtide.session import partitioned_io, default_settings
from termtide.sources import snapshots
from termtide.sources.tables import Table
from termtide.sources.warehouse import Warehouse
from termtide.workspace import cached, materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractResult:
    """Counts of rows appended to raw and of newly quarantined inputs."""

    appended: int = 0
    rejected: int = 0


def extract_snapshots(warehouse: Warehouse, snapshot_rows: DataFrame) -> ExtractResult:
    """Append every valid snapshot row to raw, including duplicates and existing keys."""
    rejected = _quarantine_rejected(warehouse, snapshot_rows)
    appended = warehouse.raw.ensure().append(
        snapshots.get_accepted_rows(snapshot_rows, warehouse.terms)
    )
    return log_extract(warehouse, ExtractResult(appended, rejected))


def extract_new_snapshots(
    warehouse: Warehouse, snapshot_rows: DataFrame
) -> tuple[ExtractResult, DataFrame]:
    """Append the latest valid row for each key not yet in raw; return the counts and those rows.

    Unlike :func:`extract_snapshots`, this is idempotent and ignores revisions to existing keys.
    """
    rejected = _quarantine_rejected(warehouse, snapshot_rows)
    raw = warehouse.raw.ensure()
    latest = get_latest_pulls(
        snapshots.get_accepted_rows(snapshot_rows, warehouse.terms), warehouse.terms
    )
    with cached(latest), partitioned_io(warehouse.spark):
        # Materialize first: re-evaluating the anti join after the append would return no rows.
        new_rows = materialize(
            find_new_rows(latest, raw.read(raw.partitions_of(latest)), RAW_KEY)
        )
    return (
        log_extract(warehouse, ExtractResult(raw.append(new_rows), rejected)),
        new_rows,
    )


def extract_pulls(warehouse: Warehouse, pulls: DataFrame) -> ExtractResult:
    """Append rows that already have a batch date, such as exported rows, to raw."""
    return log_extract(warehouse, ExtractResult(warehouse.raw.ensure().append(pulls)))


def extract_changed_shares(
    warehouse: Warehouse,
    shares: DataFrame,
    partition_filter: Column,
    run_date: date | None = None,
) -> ExtractResult:
    """Append wide rows that differ from the latest pull to raw, as the batch for ``run_date``.

    ``partition_filter`` is a ``start_date`` predicate that prunes the scan of raw. Every input row
    must satisfy it.
    """
    raw = warehouse.raw.ensure()
    batch = snapshots.stamp_batch(shares, run_date)
    changed = get_changed_pulls(
        batch, raw.read().filter(partition_filter), warehouse.terms
    )
    return log_extract(warehouse, ExtractResult(raw.append(changed)))


def extract_counts(
    warehouse: Warehouse,
    counts: DataFrame,
    start_dates: DateRange,
    run_date: date | None = None,
) -> ExtractResult:
    """Convert term counts to shares and append them to raw as the batch for ``run_date``.

    The windows must begin within ``start_dates``. Region and window keys already in raw are
    skipped, so a rerun appends only the missing rows.
    """
    batch = snapshots.stamp_batch(to_shares(counts, warehouse.terms), run_date)
    appended = warehouse.raw.ensure().append_absent(
        batch, RAW_KEY, start_dates.holds("start_date")
    )
    return log_extract(warehouse, ExtractResult(appended))


def log_extract(warehouse: Warehouse, result: ExtractResult) -> ExtractResult:
    """Log and return an extract result, using the warning level if any inputs were rejected."""
    level = logging.WARNING if result.rejected else logging.INFO
    logger.log(level, "%s into %s", result, warehouse.raw.name)
    return result


def load_staging(warehouse: Warehouse, due: Column | None = None) -> int:
    """Insert new keys from the latest raw pulls into staging; return the inserted row count.

    By default all of raw is read, which picks up rows missed by earlier runs. ``due`` is an
    optional ``start_date`` predicate that limits the partitions read from both tables.
    """
    return insert_shares(warehouse, _read_due_rows(warehouse.raw, due), due)


def insert_shares(
    warehouse: Warehouse, pulls: DataFrame, due: Column | None = None
) -> int:
    """Insert new keys from the latest of ``pulls`` into staging; return the inserted row count."""
    staging = warehouse.staging.ensure()
    new_rows = find_unstaged_rows(
        pulls, _read_due_rows(staging, due), warehouse.terms, staging.arrange
    )
    inserted = staging.append(new_rows, arranged=True)
    logger.info("inserted %d rows into %s", inserted, staging.name)
    return inserted


def load_final(warehouse: Warehouse, due: Column | None = None) -> int:
    """Rank staging, optionally filtered by ``due``, and insert new keys into final.

    Partitions with the same keys in both tables have nothing to insert. A key-only scan finds and
    skips them, to avoid shuffling and sorting their rows on every run.
    """
    staged = _read_due_rows(warehouse.staging, due)
    final = warehouse.final.ensure()
    if loaded_dates := final.partitions():
        # Existing keys that contain a null never match.
        existing = _read_due_rows(final, due).dropna(subset=list(STAGING_KEY))
        overlapping = staged.filter(final.in_partitions(loaded_dates))
        with partitioned_io(warehouse.spark):
            stale_dates = final.partitions_of(
                find_mismatched_partitions(
                    overlapping, existing, STAGING_KEY, "start_date"
                )
            )
        is_pending = F.isnull("start_date") | ~final.in_partitions(
            loaded_dates - stale_dates
        )
        staged = staged.filter(is_pending)
        due = is_pending if due is None else due & is_pending
    return insert_ranks(warehouse, staged, due)


def insert_ranks(
    warehouse: Warehouse, staged: DataFrame, due: Column | None = None
) -> int:
    """Rank all ``staged`` rows and insert new keys into final; return the inserted row count.

    Existing ranks are never updated, so a term added to a loaded window may duplicate a rank. The
    input is read twice, for sampling and for ranking. The join and write reuse the ranking shuffle.
    """
    final = warehouse.final.ensure()
    copartition_conf = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    with partitioned_io(warehouse.spark), default_settings(
        warehouse.spark, copartition_conf
    ):
        existing = _read_due_rows(final, due) if final.partitions() else None
        ranked = rank_terms(staged, warehouse.terms, absent_from=existing, by_date=True)
        inserted = final.append(ranked, arranged=True)
    logger.info("inserted %d rows into %s", inserted, final.name)
    return inserted


def _read_due_rows(table: Table, due: Column | None) -> DataFrame:
    df = table.ensure().read()
    return df if due is None else df.filter(due)


def _quarantine_rejected(warehouse: Warehouse, snapshot_rows: DataFrame) -> int:
    rejected = snapshots.get_rejected_rows(snapshot_rows, warehouse.terms)
    return warehouse.rejected.ensure().append_unseen(rejected)
