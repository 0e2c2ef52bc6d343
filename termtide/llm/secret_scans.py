"""Incrementally scan all file versions for secrets, skipping content that was already scanned.

Each version's content is addressed by its SHA-256. The ledger is a Parquet directory with one row
per blob scan, recording the rule versions applied and their findings. Both are stored in the same
row, so any scan visible after an interrupted append is complete. The ledger stores offsets, never
the secrets themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtide.llm.columns import bind_once, text_or_empty
from termtide.llm.joins import salted_join
from termtide.llm.secret_rules import DEFAULT_RULES, SecretRule
from termtide.workspace import materialize, path_exists

_FINDINGS_DDL = "array<struct<rule bigint, start bigint, end bigint>>"
LEDGER_SCHEMA = f"blob binary, rules array<bigint>, findings {_FINDINGS_DDL}"


@dataclass(frozen=True)
class ScanResult:
    """Findings for all versions, with counts of the newly scanned blobs and blob-rule pairs."""

    findings: DataFrame
    scanned_blobs: int
    scanned_pairs: int


def scan_versions(
    versions: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    *,
    place: Sequence[str] = ("path", "version"),
    content: str = "content",
) -> ScanResult:
    """Scan the (blob, rule version) pairs missing from the ledger and report findings for all rows.

    The findings have one row per row of ``versions``: the ``place`` columns, ``blob`` in
    hexadecimal and ``secrets``, a list of ``(kind, start, end)`` spans sorted by start and then by
    rule order. Offsets are in code points and ``end`` is exclusive. Other columns are dropped.
    Null content is treated as an empty blob, ``place`` values may be null, and duplicate rows are
    preserved. Findings from retired rules stay in the ledger but are not reported. The ledger does
    not support concurrent writers.
    """
    rules = list(dict.fromkeys(rules))
    if not rules:
        raise ValueError("a scan needs at least one rule")
    spark = versions.sparkSession
    blobs = versions.select(
        F.struct(*place).alias("place"),
        F.xxhash64(*place).alias("holder"),
        F.unhex(F.sha2(text_or_empty(content), 256)).alias("blob"),
        text_or_empty(content).alias("content"),
    )
    blob_refs = materialize(blobs.drop("content"))
    pending = materialize(
        _find_pending_scans(blob_refs, read_ledger(spark, ledger_path), rules)
    )
    n_blobs, n_pairs = pending.agg(F.count("*"), F.sum(F.size("rules"))).first()
    if n_blobs:
        # Including holder in the join key avoids skew on frequent blobs and selects a single copy.
        findings = _compute_match_offsets(
            _find_matches(blobs.join(pending, ["blob", "holder"]), rules)
        )
        entries = pending.join(findings, "blob", "left").select(
            "blob", "rules", "findings"
        )
        entries.write.mode("append").parquet(ledger_path)
    return ScanResult(
        _build_report(blob_refs, read_ledger(spark, ledger_path), rules),
        n_blobs,
        n_pairs or 0,
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the scan ledger, empty if the path is missing. ``findings`` is null for clean blobs."""
    if path_exists(spark, ledger_path):
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    return spark.range(0).select(
        F.inline(F.lit(None).cast(f"array<struct<{LEDGER_SCHEMA}>>"))
    )


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return F.array(*[F.lit(rule.version).cast("long") for rule in rules])


def _find_pending_scans(
    blob_refs: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return each blob that needs scanning, with its pending rule versions and one ``holder``."""
    unique_blobs = blob_refs.groupBy("blob").agg(F.min("holder").alias("holder"))
    scanned = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("met"))
    pending = F.array_except(_rule_versions(rules), F.coalesce("met", F.array()))
    scans = unique_blobs.join(scanned, "blob", "left").select(
        "blob", "holder", pending.alias("rules")
    )
    return scans.filter(F.size("rules") > 0)


def _find_matches(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each match's index, length, preceding gap and whether it meets ``min_length``."""

    def match_rule(rule: SecretRule) -> Column:
        def measure_matches(gaps: Column) -> Column:
            full_matches, groups = (
                F.regexp_extract_all("content", F.lit(rule.pattern), group_index)
                for group_index in (0, rule.group)
            )
            matches = F.arrays_zip(full_matches.alias("whole"), groups.alias("group"))
            match_structs = F.transform(
                matches,
                lambda match, index: F.struct(
                    F.lit(rule.version).cast("long").alias("rule"),
                    index.alias("number"),
                    F.length(gaps[index]).alias("gap"),
                    F.length(match["whole"]).alias("length"),
                    (F.length(match["group"]) >= rule.min_length).alias("counts"),
                ),
            )
            return F.when(F.size(gaps) > 1, match_structs)

        is_pending = F.array_contains("rules", F.lit(rule.version).cast("long"))
        return F.when(
            is_pending & F.col("content").rlike(rule.pattern),
            bind_once(F.split("content", rule.pattern), measure_matches),
        )

    rule_matches = F.filter(
        F.array(*map(match_rule, rules)), lambda matches: matches.isNotNull()
    )
    # Duplicate input rows share a blob and holder and are each scanned, so deduplicate the matches.
    return blobs.select("blob", F.inline(F.flatten(rule_matches))).distinct()


def _compute_match_offsets(matches: DataFrame) -> DataFrame:
    """Compute offsets as a running sum of gap and match lengths, partitioned by blob and rule."""
    running_window = Window.partitionBy("blob", "rule").orderBy("number")
    end = F.sum(F.col("gap") + F.col("length")).over(running_window)
    finding = F.struct("rule", (F.col("end") - F.col("length")).alias("start"), "end")
    valid_matches = matches.withColumn("end", end).filter("counts")
    return valid_matches.groupBy("blob").agg(F.collect_list(finding).alias("findings"))


def _build_report(
    blob_refs: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    rule_order = F.array_position(_rule_versions(rules), F.col("rule")).cast("int")
    findings = ledger.select("blob", F.inline("findings")).withColumn(
        "order", rule_order
    )
    findings_by_blob = (
        findings.filter(F.col("order") > 0)
        .groupBy("blob")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "order", "end"))).alias(
                "found"
            )
        )
    )
    kinds = F.lit([rule.kind for rule in rules])
    secrets = F.transform(
        F.coalesce("found", F.array()),
        lambda finding: F.struct(
            F.element_at(kinds, finding["order"]).alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        ),
    )
    joined = salted_join(
        blob_refs, findings_by_blob, "blob", "left", spread_by="holder"
    )
    report = (
        F.col("place")
        .withField("blob", F.lower(F.hex("blob")))
        .withField("secrets", secrets)
    )
    return joined.select(report.alias("report")).select("report.*")
