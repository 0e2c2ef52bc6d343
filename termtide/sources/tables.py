"""Read and write partitioned Parquet tables in the session catalog.

Plain Parquet has no transactions, so each table supports only one writer at a time. Under that
constraint, any write can be retried after a failure at any point without losing existing rows.

Writes first shuffle rows by the partition column to avoid small files. Callers that can shuffle
more cheaply, for example before exploding rows, pass ``arranged=True`` to skip this step. This only
affects file layout, never the data.
"""

from __future__ import annotations

import logging
import secrets
import threading
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termtide.model import DATE
from termtide.operators.keys import find_new_rows
from termtide.session import overriding, partitioned_io, default_settings
from termtide.workspace import (
    cleaning_up,
    count_children,
    fresh_folder,
    materialize,
    path_exists,
    touch,
)

logger = logging.getLogger(__name__)

PartitionValue = date | int

# The overwrite mode is a session-level setting, so threads must not change it concurrently.
_OVERWRITE_LOCK = threading.Lock()
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Spark includes the same UUID in the name of every file produced by a single write.
_WRITE_ID = "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"

# After rebalancing, each task writes few partitions, so use concurrent writers instead of sorting
# by partition. Each open file buffers one row group. Above the limit, Spark falls back to sorting.
_DIRECT_WRITE = {
    "spark.sql.maxConcurrentOutputFileWriters": "48",
    "parquet.block.size": str(16 << 20),
}


class _TableMetadata(NamedTuple):
    """Storage metadata from the catalog, which may differ from the table's declared layout."""

    is_partitioned: bool
    managed_location: str | None = None


@dataclass(frozen=True)
class Table:
    """A catalog table with a declared schema and an optional date or integer partition column."""

    spark: SparkSession
    name: str
    schema: StructType
    partition_by: str | None = "start_date"
    _ensured: _TableMetadata | None = None

    def sibling(
        self, suffix: str, schema: StructType, partition_by: str | None = None
    ) -> Table:
        """Return a table named ``<name>_<suffix>`` in the same database."""
        quote = "`" if self.name.endswith("`") else ""
        name = f"{self.name.removesuffix('`')}_{suffix}{quote}"
        return Table(self.spark, name, schema, partition_by)

    def in_session(self, spark: SparkSession) -> Table:
        """Return this table bound to another session, such as a micro-batch's session."""
        return Table(spark, self.name, self.schema, self.partition_by)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def ensure(self) -> Table:
        """Create the table if it is missing; otherwise refresh it and recover interrupted writes.

        An existing table keeps its rows and layout, and its file listing is refreshed. The returned
        instance caches its metadata and skips these steps on later calls, so use it for a single
        job only.
        """
        if self._ensured:
            return self
        if not self.exists():
            layout = (
                f" PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
            )
            self._run(
                "CREATE TABLE IF NOT EXISTS",
                f"({self._columns_ddl}) USING parquet{layout}",
            )
            return replace(self, _ensured=_TableMetadata(bool(self.partition_by)))
        table = replace(self, _ensured=self._describe())
        table._recover()
        return table

    def recovered(self) -> Table:
        """Like :meth:`ensure`, but for read-only jobs: a missing table is not created."""
        return self.ensure() if self._ensured or self.exists() else self

    def add_missing_columns(self) -> None:
        """Add declared columns missing from an existing table. Existing rows get null values."""
        columns = (
            self.spark.table(self.name).columns if self.exists() else self.schema.names
        )
        missing = [
            field for field in self.schema if field.name not in map(str.lower, columns)
        ]
        if missing:
            replace(
                self, schema=StructType([f for f in self.schema if f not in missing])
            ).ensure()
            added = replace(self, schema=StructType(missing))
            self._run("ALTER TABLE", f"ADD COLUMNS ({added._columns_ddl})")

    def drop(self) -> None:
        """Drop the table and its journal if they exist."""
        for table in (self._journal, self):
            table._run("DROP TABLE IF EXISTS")

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the table, or only the given partitions, in the declared column order."""
        df = self.spark.table(self.name).select(*self.schema.names)
        return df if partitions is None else df.filter(self.in_partitions(partitions))

    def read_back(self) -> DataFrame:
        """Read the table's current contents for use outside the job that wrote them.

        File listing is triggered here, under the job's settings, and Spark caches the result.
        """
        df = self.ensure().read()
        with partitioned_io(self.spark):
            df.isEmpty()
        return df

    def read_with_file(
        self, partitions: Collection[PartitionValue] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, with a ``file_path`` column to distinguish separate appends."""
        return self.read(partitions).withColumn(
            "file_path", F.col("_metadata.file_path")
        )

    def in_partitions(self, partitions: Collection[PartitionValue]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        if not partitions:
            return F.lit(False)
        return F.expr(
            f"{self.partition_by} IN ({', '.join(map(_sql_literal, sorted(partitions)))})"
        )

    def partitions(self) -> set[PartitionValue]:
        """Return the table's non-null partition values, using the catalog where possible."""
        if not self._describe().is_partitioned:
            return self.partitions_of(self.read())
        return {
            self._partition_named(dir_name) for dir_name in self._known_folders()
        } - {None}

    def partitioned_location(self) -> str | None:
        """Return the table's location if it is stored as partitioned Parquet, otherwise None."""
        details = dict(self._facts())
        is_parquet = details.get("Provider", "").lower() == "parquet"
        return (
            details.get("Location")
            if is_parquet and self._describe().is_partitioned
            else None
        )

    def writes(self, partitions: Collection[PartitionValue] | None = None) -> list[str]:
        """Return one write ID for each append or rewrite that has files in the table."""
        with partitioned_io(self.spark):
            files = self.read(partitions).select("_metadata.file_name").distinct()
            return files.agg(
                F.collect_set(F.regexp_extract("file_name", _WRITE_ID, 0))
            ).first()[0]

    @staticmethod
    def written_by(write_ids: Collection[str]) -> Column:
        """Return a predicate that filters :meth:`read` output by IDs from :meth:`writes`."""
        return F.regexp_extract("_metadata.file_name", _WRITE_ID, 0).isin(*write_ids)

    def partitions_of(self, df: DataFrame) -> set[PartitionValue]:
        """Collect only the distinct, non-null partition values of ``df`` to the driver."""
        return {
            row[0] for row in df.select(self.partition_by).dropna().distinct().collect()
        }

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance rows for writing: one task for a small partition, several for a large one."""
        return df.hint("rebalance", *([self.partition_by] if self.partition_by else []))

    def append(self, df: DataFrame, *, arranged: bool = False) -> int:
        """Append rows cast to the table schema, matching columns by name; return the row count."""
        return self._insert(df, overwrite=False, arranged=arranged)["rows"]

    def append_absent(
        self, df: DataFrame, key: Sequence[str], scan_filter: Column | None = None
    ) -> int:
        """Append only rows with new keys and return their count. Existing rows are not updated.

        ``scan_filter`` prunes the table scan. It must be a key predicate that all input rows match.
        """
        existing_df = (
            self.read() if scan_filter is None else self.read().filter(scan_filter)
        )
        return self.append(find_new_rows(df, existing_df, key))

    def append_unseen(self, df: DataFrame, scan_filter: Column | None = None) -> int:
        """Like :meth:`append_absent`, but compare entire rows, respecting duplicate counts."""
        existing_df = (
            self.read() if scan_filter is None else self.read().filter(scan_filter)
        )
        return self.append(self._conform(df, self.schema).exceptAll(existing_df))

    def append_once(self, df: DataFrame, manifest_dir: str) -> int:
        """Append rows, including duplicates. Retries with the same ``manifest_dir`` are idempotent.

        The first attempt saves a manifest of the table's existing files. A retry skips rows found
        in files added since then, so it also completes a partially committed append.
        """
        affected_partitions = self.partitions_of(df) if self.partition_by else None
        existing_df = self.read_with_file(affected_partitions)
        marker_path = f"{manifest_dir}/_noted"
        if path_exists(self.spark, marker_path):
            manifest_df = self.spark.read.schema("file_path string").parquet(
                manifest_dir
            )
            written_df = existing_df.join(manifest_df, "file_path", "left_anti").drop(
                "file_path"
            )
            df = self._conform(df, self.schema).exceptAll(written_df)
        else:
            existing_df.select("file_path").distinct().write.mode("append").parquet(
                manifest_dir
            )
            touch(self.spark, marker_path)
        return self.append(df)

    def overwrite(self, df: DataFrame, *, arranged: bool = False) -> int:
        """Overwrite the table with rows derived from other tables; return the row count.

        A partitioned table keeps its old rows until all new rows have been written.
        """
        if self._describe().is_partitioned:
            return self.overwrite_partitions(df, self.partitions(), arranged=arranged)
        with _OVERWRITE_LOCK, self._overwrite_mode("static"):
            return self._insert(df, overwrite=True, arranged=arranged)["rows"]

    def overwrite_partitions(
        self,
        df: DataFrame,
        partitions: Collection[PartitionValue] = (),
        *,
        arranged: bool = False,
    ) -> int:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``partitions``.

        ``df`` must not read from this table; use :meth:`rewrite` if it does.
        """
        self._require_partitioned()
        metric = (
            F.collect_set(self.partition_by).cast("array<string>").alias("partitions")
        )
        with _OVERWRITE_LOCK, self._overwrite_mode("dynamic"):
            write_stats = self._insert(df, metric, overwrite=True, arranged=arranged)
        self.drop_partitions(
            [p for p in partitions if str(p) not in write_stats["partitions"]]
        )
        return write_stats["rows"]

    def drop_partitions(self, partitions: Collection[PartitionValue]) -> None:
        """Drop the given partitions if they exist."""
        specs = [
            f"PARTITION ({self.partition_by} = {_sql_literal(value)})"
            for value in partitions
        ]
        if specs:
            self._run("ALTER TABLE", f"DROP IF EXISTS {', '.join(specs)}")

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[PartitionValue] = (),
        arranged: bool = False,
    ) -> int:
        """Like :meth:`overwrite_partitions`, but for rows derived from this table.

        The new data is fully materialized and registered as a journal table before any partition
        is modified. If the run fails after that, the next :meth:`ensure` replays the journal.
        """
        self._require_partitioned()
        with cleaning_up(), partitioned_io(self.spark):
            journal_dir = fresh_folder(self.spark, "journal")
            staged_df = materialize(self._conform(df, self.schema), journal_dir)
            with self._journaled(journal_dir):
                if arranged:
                    return self.overwrite_partitions(
                        staged_df, partitions, arranged=True
                    )
                return self.overwrite_partitions(staged_df, partitions)

    def revise(
        self, df: DataFrame, changed: str, *, arranged: bool = False
    ) -> DataFrame:
        """Like :meth:`rewrite`, but only for partitions where ``changed`` is true for any row.

        Return the materialized input, which may include extra columns describing the revision.
        """
        self._require_partitioned()
        revision_dir = fresh_folder(self.spark, "revision")
        with partitioned_io(self.spark):
            staged_df = materialize(df, revision_dir)
        if dirty := self.partitions_of(staged_df.filter(changed)):
            with self._journaled(revision_dir):
                self.overwrite_partitions(
                    staged_df.filter(self.in_partitions(dirty)), arranged=arranged
                )
        return staged_df

    def upsert(
        self,
        changes: DataFrame,
        key: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append new keys and rewrite only the partitions in which an existing key has changed.

        ``transform`` maps each change to the new rows for its key, without a shuffle. Returning no
        rows deletes the key. Keys must not move between partitions. The upsert is idempotent.
        """
        if not self.partitions():
            self.append(transform(self.arrange(changes)), arranged=True)
            return
        with cleaning_up():
            changes = materialize(changes)
            affected = self.partitions_of(changes)
            stale = self.partitions_of(
                self.read(affected).join(changes, list(key), "left_semi")
            )
            if stale:
                unchanged_df = find_new_rows(self.read(stale), changes, key)
                updated_df = transform(changes.filter(self.in_partitions(stale)))
                self.rewrite(
                    unchanged_df.unionByName(updated_df.select(*self.schema.names)),
                    stale,
                )
            if affected - stale:
                inserts_df = changes.filter(self.in_partitions(affected - stale))
                self.append(transform(self.arrange(inserts_df)), arranged=True)

    @property
    def _journal(self) -> Table:
        return self.sibling("_journal", self.schema)

    @property
    def _columns_ddl(self) -> str:
        return ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in self.schema
        )

    def _recover(self) -> None:
        self.spark.catalog.refreshTable(self.name)
        metadata = self._describe()
        if not metadata.is_partitioned:
            return
        # A write commits its files before updating the catalog. An unregistered partition would be
        # invisible to the next load, then reappear alongside the rows that load appends.
        if metadata.managed_location:
            num_dirs = count_children(
                self.spark, metadata.managed_location, f"{self.partition_by}=*"
            )
            if num_dirs > len(self._known_folders()):
                logger.warning(
                    "registering what an interrupted write added to %s", self.name
                )
                self.spark.catalog.recoverPartitions(self.name)
        if self._journal.exists():
            logger.warning("completing an interrupted rewrite of %s", self.name)
            self.overwrite_partitions(self._journal.read())
            self._journal._run("DROP TABLE")

    @contextmanager
    def _journaled(self, journal_dir: str) -> Iterator[None]:
        """Register materialized rows as the journal, keeping it for recovery if the block fails."""
        self.spark.catalog.createTable(
            self._journal.name, journal_dir, "parquet", self.schema
        )
        yield
        self._journal._run("DROP TABLE")

    def _insert(
        self, df: DataFrame, *metrics: Column, overwrite: bool, arranged: bool
    ) -> dict:
        # insertInto resolves columns by position, and the catalog puts the partition column last.
        df = self._conform(df, self.spark.table(self.name).schema)
        df = df if arranged else self.arrange(df)
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"), *metrics)
        # Hadoop commits all task output under the job's attempt ID, which Spark leaves at 0. A
        # random ID prevents this write from committing files left behind by a killed job.
        attempt_conf = {
            "mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(1 << 30))
        }
        spark = df.sparkSession
        with partitioned_io(spark), default_settings(spark, _DIRECT_WRITE), overriding(
            spark, attempt_conf
        ):
            observed_df.write.insertInto(self.name, overwrite=overwrite)
        return observation.get

    def _conform(self, df: DataFrame, schema: StructType) -> DataFrame:
        if {name.lower() for name in schema.names} != set(self.schema.names):
            raise ValueError(
                f"{self.name} has columns {schema.names}, not {self.schema.names}"
            )
        return df.selectExpr(
            *[
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in schema
            ]
        )

    def _partition_named(self, dir_name: str) -> PartitionValue | None:
        value = dir_name.partition("=")[2]
        parse = (
            date.fromisoformat
            if self.schema[self.partition_by].dataType == DATE
            else int
        )
        return None if value == _NULL_PARTITION else parse(value)

    def _known_folders(self) -> list[str]:
        return [row.partition for row in self._run("SHOW PARTITIONS").collect()]

    def _describe(self) -> _TableMetadata:
        if self._ensured:
            return self._ensured
        rows = self._facts()
        details = dict(rows)
        labels = "\n".join(name for name, _ in rows)
        partition_section = (
            f"# Partition Information\n# col_name\n{self.partition_by}\n\n"
        )
        return _TableMetadata(
            is_partitioned=partition_section in labels,
            managed_location=(
                details.get("Location") if details.get("Type") == "MANAGED" else None
            ),
        )

    def _facts(self) -> list[tuple[str, str]]:
        return [row[:2] for row in self._run("DESCRIBE TABLE EXTENDED").collect()]

    def _require_partitioned(self) -> None:
        if not self._describe().is_partitioned:
            raise ValueError(f"{self.name} is not partitioned by {self.partition_by}")

    def _overwrite_mode(self, mode: str) -> AbstractContextManager[None]:
        return overriding(
            self.spark, {"spark.sql.sources.partitionOverwriteMode": mode}
        )

    def _run(self, command: str, clauses: str = "") -> DataFrame:
        return self.spark.sql(
            f"{command} IDENTIFIER(:name) {clauses}", args={"name": self.name}
        )


def _sql_literal(value: PartitionValue) -> str:
    return f"DATE '{value.isoformat()}'" if isinstance(value, date) else str(int(value))
