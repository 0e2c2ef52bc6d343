"""An isolated database for running a job against a data directory without modifying it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from termtide.model import DEFAULT_TERMS, Terms
from termtide.sources.datasets import read_dataset
from termtide.sources.tables import Table
from termtide.sources.warehouse import Warehouse
from termtide.workspace import fresh_folder, on_cleanup


class Sandbox:
    """A new, empty database in working storage, with read access to the datasets in ``data_dir``.

    Results read its tables lazily, so it persists until :meth:`drop` is called or an enclosing
    :func:`~termtide.workspace.cleaning_up` block exits.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.database = f"termtide_{uuid.uuid4().hex}"
        self._folder = fresh_folder(spark, "sandbox")
        spark.sql(
            f"CREATE DATABASE {self.database} LOCATION :folder",
            {"folder": self._folder},
        )
        on_cleanup(self.drop)

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset from the data directory."""
        return read_dataset(self.spark, self.data_dir, dataset)

    def table_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def folder(self, name: str) -> str:
        """Return a directory path for non-table files, such as a streaming checkpoint."""
        return f"{self._folder}/files/{name}"

    def warehouse(self, terms: Terms = DEFAULT_TERMS) -> Warehouse:
        """Return a warehouse in this sandbox without creating its three tables."""
        return Warehouse(
            self.spark, *map(self.table_name, ("raw", "staging", "final")), terms
        )

    def warehouse_over_raw(self) -> Warehouse:
        """Return a warehouse whose raw layer is a read-only ``raw_interest`` view, not a copy."""
        self.read("raw_interest").createOrReplaceTempView(self._raw_view)
        return Warehouse(
            self.spark, self._raw_view, *map(self.table_name, ("staging", "final"))
        )

    def loaded_warehouse(self) -> Warehouse:
        """Return a warehouse with all three tables seeded from the data directory."""
        warehouse = self.warehouse()
        datasets = ("raw_interest", "staged_interest", "ranked_interest")
        for dataset, table in zip(datasets, warehouse.layers.values()):
            self.copy(dataset, table)
        return warehouse

    def copy(self, dataset: str, table: Table) -> None:
        """Seed a table with a copy of a dataset from the data directory."""
        table.ensure().append(self.read(dataset))

    def drop(self) -> None:
        """Drop the sandbox database and all its contents."""
        self.spark.catalog.dropTempView(self._raw_view)
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.database} CASCADE")

    @property
    def _raw_view(self) -> str:
        return f"{self.database}_raw"
