"""Maintenance jobs that repair or rebuild the tables written by insert-only loads.

Only changed partitions are rewritten. In-place rewrites go through the table's journal, so an
interrupted job loses no keys and can safely be rerun.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtide.functions.dates import DateRange, in_scope
from termtide.functions.shares import rank_in_row
from termtide.model import (
    FINAL_SCHEMA,
    RANK_GROUP,
    RAW_KEY,
    STAGING_KEY,
    STAGING_SCHEMA,
    Term,
    Terms,
)
from termtide.operators.keys import find_mismatched_partitions
from termtide.operators.matching import match_staging, stored_rows, stored_share_differs
from termtide.operators.pulls import get_first_pulls, latest_pull_agg, get_latest_pulls
from termtide.operators.ranking import rank_pulls, rank_terms
from termtide.operators.reshape import Fields, explode_per_term, unpivot_terms
from termtide.operators.versions import rank_versions
from termtide.quality.checks import run_duplicate_checks
from termtide.session import partitioned_io
from termtide.sources.tables import Table
from termtide.sources.warehouse import Warehouse
from termtide.workspace import materialize

logger = logging.getLogger(__name__)


def compact_raw(warehouse: Warehouse) -> DataFrame:
    """Deduplicate raw to the latest pull per key and return those rows with ``removed_rows``."""
    raw = warehouse.raw.ensure()
    by_key = raw.read().groupBy(*RAW_KEY)
    by_key = by_key.agg(
        latest_pull_agg(warehouse.terms).alias("_pull"), F.count("*").alias("_rows")
    )
    latest = by_key.selectExpr(*RAW_KEY, "_pull.*", "_rows - 1 AS removed_rows")
    return _deduplicate(
        raw,
        "raw",
        latest.select(*raw.schema.names, "removed_rows"),
        repeated="removed_rows > 0",
    )


def repair_staging(warehouse: Warehouse) -> DataFrame:
    """Deduplicate staging, keeping the maximum share per key.

    Returns each key with its original row count (``stored_rows``) and a ``conflicting`` flag that
    is true if its shares differed.
    """
    staging = warehouse.staging.ensure()
    share = "search_term_interest"
    shares_differ = (F.min(share) < F.max(share)) | (F.count(share) < F.count("*"))
    by_key = staging.read().groupBy(*STAGING_KEY)
    by_key = by_key.agg(
        F.max(share).alias(share),
        F.count("*").alias("stored_rows"),
        ((F.count(share) > 0) & shares_differ).alias("conflicting"),
    )
    deduplicated = by_key.select(*STAGING_SCHEMA.names, "stored_rows", "conflicting")
    return _deduplicate(staging, "staging", deduplicated, repeated="stored_rows > 1")


def merge_revisions(warehouse: Warehouse, scope: DateRange | None = None) -> DataFrame:
    """Upsert the latest raw pulls into staging and rerank final, optionally within ``scope``.

    A pulled key replaces all existing rows for that key; other rows are retained. Returns the
    merged rows with their rank and ``merge_action``: inserted, updated, unchanged or kept. Only
    changed start date partitions are written in either table.

    Most pulled windows have no unlisted terms and are ranked in wide format. Only the remaining
    windows, including those without a pull, are shuffled in long format.
    """
    warehouse = warehouse.ensure()
    terms = warehouse.terms
    staging = warehouse.staging
    final = warehouse.final
    raw, staged, ranked = (
        t.read().filter(in_scope(scope)) for t in warehouse.layers.values()
    )
    with partitioned_io(warehouse.spark):
        matched = materialize(
            match_staging(get_latest_pulls(raw, terms), staged, terms)
        )
        listed_only = _build_upsert_rows(
            staging.arrange(matched.filter("unlisted_rows = 0")), terms
        )
        mixed = _build_upsert_rows(matched.filter("unlisted_rows > 0"), terms).drop(
            "rank"
        )
        unranked = materialize(
            mixed.unionByName(_get_retained_rows(staged, matched, terms))
        )
        merged = listed_only.unionByName(rank_terms(unranked, terms, by_date=True))

        if revised_dates := staging.partitions_of(
            _build_upsert_rows(matched, terms).filter("_changes_table")
        ):
            is_revised = staging.in_partitions(revised_dates)
            rewritten = staging.revise(
                merged.filter(is_revised), changed="true", arranged=True
            )
            merged = rewritten.unionByName(merged.filter(~is_revised))
        # Diff final separately: after an interruption, staging no longer shows which ranks are stale.
        if stale_dates := differing_dates(final, merged, ranked):
            updates = merged.filter(final.in_partitions(stale_dates))
            final.overwrite_partitions(updates, stale_dates, arranged=True)
    return merged.select(*FINAL_SCHEMA.names, "merge_action")


def differing_dates(
    table: Table, expected: DataFrame, existing: DataFrame
) -> set[date]:
    """Return the start dates where the two DataFrames differ, comparing sums of row hashes."""
    return table.partitions_of(
        find_mismatched_partitions(expected, existing, table.schema.names, "start_date")
    )


def reload_staging(warehouse: Warehouse, dates: DateRange) -> int:
    """Overwrite a start date range in staging with the latest raw pulls; return the row count.

    Partitions in the range that have no raw data are emptied. Those outside it are untouched.
    """
    raw = warehouse.raw.ensure()
    staging = warehouse.staging.ensure()
    pulls = get_latest_pulls(
        raw.read().filter(dates.holds("start_date")), warehouse.terms
    )
    rows = unpivot_terms(staging.arrange(pulls), warehouse.terms)
    existing_dates = [day for day in staging.partitions() if day in dates]
    return staging.overwrite_partitions(rows, existing_dates, arranged=True)


def replay_final(warehouse: Warehouse) -> DataFrame:
    """Rebuild final as if a load had run at the end of every pull date.

    Loads are first-write-wins, so ranking each key's first pull in a single pass is equivalent to
    replaying every run. Returns the rows with their load date in ``loaded_on``.
    """
    final = warehouse.final.ensure()
    with partitioned_io(warehouse.spark):
        first_pulls = get_first_pulls(warehouse.raw.ensure().read(), warehouse.terms)
        first_pulls = materialize(
            final.arrange(first_pulls.withColumnRenamed("batch_date", "loaded_on"))
        )
    ranked = rank_pulls(first_pulls, warehouse.terms, keep=["loaded_on"])
    final.overwrite(ranked, arranged=True)
    return ranked


def write_history(warehouse: Warehouse) -> int:
    """Overwrite the history table with all share and rank versions; return the row count."""
    versions = rank_versions(warehouse.raw.ensure().read(), warehouse.terms)
    return warehouse.history.ensure().overwrite(versions)


def compact_small_files(
    table: Table, min_files: int = 4, small_file_bytes: int = 4 << 20
) -> set[date]:
    """Compact partitions with at least ``min_files`` small files and return their dates.

    Each run with late-arriving keys adds a file to the affected partitions. No rows are changed.
    """
    with partitioned_io(table.spark):
        rows = (
            table.ensure()
            .read_with_file()
            .filter(F.col("_metadata.file_size") < small_file_bytes)
        )
        file_counts = rows.groupBy("start_date").agg(
            F.count_distinct("file_path").alias("files")
        )
        fragmented = table.partitions_of(
            file_counts.filter(F.col("files") >= min_files)
        )
    if fragmented:
        table.rewrite(table.read(fragmented))
    logger.info("merged the files of %d dates in %s", len(fragmented), table.name)
    return fragmented


def _build_upsert_rows(matched: DataFrame, terms: Terms) -> DataFrame:
    """Unpivot matched pulls, adding the rank among listed terms and the staging merge action."""

    def build_upsert_fields(term: Term) -> Fields:
        stored_count = stored_rows(term)
        differs = stored_share_differs(term)
        action = (
            F.when(stored_count == 0, "inserted")
            .when(differs, "updated")
            .otherwise("unchanged")
        )
        return {
            "search_term_interest": term.column,
            "rank": rank_in_row(term, terms),
            "merge_action": action,
            "_changes_table": differs | (stored_count != 1),
        }

    return explode_per_term(matched, RANK_GROUP, terms, build_upsert_fields)


def _get_retained_rows(
    staging: DataFrame, matched: DataFrame, terms: Terms
) -> DataFrame:
    """Return the staging rows that are not replaced by a pull."""
    same_window = [staging[column] == matched[column] for column in RANK_GROUP]
    join_condition = [*same_window, staging["search_term"].isin(terms.labels)]
    # Both sides of this join are plain scans, so Spark can split a skewed window across tasks.
    retained = staging.join(matched, join_condition, "left_anti")
    return retained.withColumns(
        {"merge_action": F.lit("kept"), "_changes_table": F.lit(False)}
    )


def _deduplicate(
    table: Table, layer: str, deduplicated: DataFrame, repeated: str
) -> DataFrame:
    """Rewrite partitions with a row matching ``repeated``, then verify no duplicates remain."""
    deduplicated = table.revise(deduplicated, changed=repeated)
    run_duplicate_checks(strict=True, **{layer: table.read()})
    return deduplicated
