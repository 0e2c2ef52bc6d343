"""The raw, staging and final warehouse layers and their auxiliary tables."""

from __future__ import annotations

import copy

from pyspark.sql import SparkSession

from termtide.model import (
    DEFAULT_TERMS,
    FILE_LOADS_SCHEMA,
    FINAL_SCHEMA,
    HISTORY_SCHEMA,
    LEDGER_SCHEMA,
    STAGING_SCHEMA,
    INGESTED_FILES_SCHEMA,
    Terms,
    raw_schema,
)
from termtide.sources.csv_snapshots import QUARANTINE_SCHEMA
from termtide.sources.run_requests import REJECTED_REQUEST_SCHEMA
from termtide.sources.snapshots import rejected_schema
from termtide.sources.tables import Table


class Warehouse:
    """The raw, staging and final tables, identified by catalog name, and the terms they track.

    This class is stateless: runs share state only through the tables. Auxiliary tables are named
    after the layer tables and created on first use:

    * ``<raw>_rejected``: snapshot rows with a missing region or an invalid date.
    * ``<raw>_quarantine``: CSV files and lines that could not be loaded.
    * ``<raw>_files`` and ``<raw>_file_loads``: ingested CSV files and their load progress.
    * ``<raw>_refused``: manual requests with an invalid configuration.
    * ``<raw>_unscheduled``: requests skipped by a run that processes only scheduled requests.
    * ``<final>_history``: every version of each share and rank.
    * ``<final>_ledger``: fully loaded start dates and their check results.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: str,
        staging: str,
        final: str,
        terms: Terms = DEFAULT_TERMS,
    ):
        if len({name.lower() for name in (raw, staging, final)}) != 3:
            raise ValueError("raw, staging and final must be three different tables")
        self.spark = spark
        self.terms = terms
        self.raw = Table(spark, raw, raw_schema(terms))
        self.staging = Table(spark, staging, STAGING_SCHEMA)
        self.final = Table(spark, final, FINAL_SCHEMA)
        self.rejected = self.raw.sibling("rejected", rejected_schema(terms))
        self.quarantine = self.raw.sibling("quarantine", QUARANTINE_SCHEMA)
        self.taken_files = self.raw.sibling("files", INGESTED_FILES_SCHEMA)
        self.file_loads = self.raw.sibling("file_loads", FILE_LOADS_SCHEMA)
        self.refused = self.raw.sibling("refused", REJECTED_REQUEST_SCHEMA)
        self.unscheduled = self.raw.sibling("unscheduled", REJECTED_REQUEST_SCHEMA)
        self.history = self.final.sibling("history", HISTORY_SCHEMA, "start_date")
        self.ledger = self.final.sibling("ledger", LEDGER_SCHEMA)

    @property
    def layers(self) -> dict[str, Table]:
        return {"raw": self.raw, "staging": self.staging, "final": self.final}

    def with_terms(self, terms: Terms) -> Warehouse:
        """Return a warehouse over the same tables, configured with different terms."""
        return Warehouse(
            self.spark, *[table.name for table in self.layers.values()], terms
        )

    def ensure(self) -> Warehouse:
        """Call :meth:`Table.ensure` on all three layers and return a copy for a single job."""
        warehouse = copy.copy(self)
        warehouse.raw, warehouse.staging, warehouse.final = map(
            Table.ensure, self.layers.values()
        )
        return warehouse
