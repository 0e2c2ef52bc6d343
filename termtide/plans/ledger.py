"""Track processed partitions in a ledger so that incremental runs can skip unchanged start dates.

Every key includes its start date, so each date is loaded and checked independently. After a
complete run, the ledger records each date's check results and a digest of its files in the three
tables. While those files are unchanged, reloading the date would insert nothing and its checks
would give the same results. An incremental run therefore reads new weeks, not the whole history.

Files are identified by path, size and modification time. Any append, rewrite, drop or in-place
edit, by any tool, causes the affected dates to be reprocessed, as does an interrupted run. Losing
the ledger only costs one full run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from termtide.quality.checks import DuplicateStats
from termtide.session import local_table, partitioned_io, small_files_io
from termtide.sources.tables import Table
from termtide.sources.warehouse import Warehouse
from termtide.workspace import escape_glob


class Ledger:
    """Ledger state for a single run."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse.ensure()
        # List raw files before promoting any data, so late-arriving files are not marked as loaded.
        self._raw_files = _file_digests(self._warehouse.raw)
        self._settled = self._valid_entries() if warehouse.ledger.exists() else []

    def is_due(self) -> Column:
        """Return a predicate for the start dates to load and check, usable for partition pruning."""
        is_processed = self._warehouse.raw.in_partitions(
            {entry.start_date for entry in self._settled}
        )
        return F.isnull("start_date") | ~is_processed

    def settle(self, new_stats: Sequence[DuplicateStats]) -> list[DuplicateStats]:
        """Record check results for newly loaded dates; return them with the still-valid results."""
        all_stats = [*self._settled, *new_stats]
        digests = self._digests()
        entries = [
            (*stats, digests[stats.start_date])
            for stats in all_stats
            if stats.start_date in digests
        ]
        if new_stats and entries:
            ledger = self._warehouse.ledger.ensure()
            # Write a single file so that a date's entries are either all present or all missing.
            entries_df = local_table(ledger.spark, entries, ledger.schema).coalesce(1)
            ledger.overwrite(entries_df, arranged=True)
        return all_stats

    def _valid_entries(self) -> list[DuplicateStats]:
        digests = self._digests()
        entries = self._warehouse.ledger.ensure().read().collect()
        return [
            DuplicateStats(*e[:-1])
            for e in entries
            if digests.get(e.start_date) == e.files_digest
        ]

    def _digests(self) -> dict[date, str]:
        """Return per-date file digests across all layers; empty if any is not laid out by date."""
        downstream_tables = (self._warehouse.staging, self._warehouse.final)
        layer_digests = [self._raw_files, *map(_file_digests, downstream_tables)]
        if None in layer_digests:
            return {}
        start_dates = set().union(*layer_digests)
        return {
            day: " ".join(digests.get(day, "-") for digests in layer_digests)
            for day in start_dates
        }


def _file_digests(table: Table) -> dict[date, str] | None:
    """Hash file metadata on the executors, without opening files, and collect a digest per date."""
    spark = table.spark
    location = table.partitioned_location()
    if location is None:
        return None
    partition_date = F.regexp_extract(
        "path", r"/start_date=([^/]+)/[^/]+$", 1
    ).try_cast("date")
    file_hash = F.xxhash64("path", "length", "modificationTime").cast("decimal(20, 0)")
    with partitioned_io(spark), small_files_io(spark):
        files = spark.read.load(
            escape_glob(location), "binaryFile", recursiveFileLookup=True
        )
        digests = dict(
            files.groupBy(partition_date.alias("day"))
            .agg(F.sum(file_hash).cast("string"))
            .collect()
        )
    digests.pop(None, None)
    # A partition with no files under the table path may have a custom location.
    return digests if table.partitions() <= digests.keys() else None
