"""Rankings that correct for issues found by the audits, without modifying stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtide.functions.shares import has_valid_shares
from termtide.model import DEFAULT_TERMS, RAW_KEY, Terms
from termtide.operators.pulls import latest_pull_agg, get_latest_pulls, pull_version
from termtide.operators.ranking import rank_pulls
from termtide.quality.audits import name_variants
from termtide.workspace import materialize


def rank_valid_pulls(raw_df: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Rank by each window's latest valid pull, so an invalid revision cannot override a valid one.

    ``pull_used`` is ``newest`` if the latest pull is valid, ``earlier`` if an invalid pull was
    skipped, or ``unsound`` if the window has no valid pull and falls back to its latest.
    """
    latest_valid = F.max(F.when(has_valid_shares(terms), pull_version(terms)))
    latest_df = raw_df.groupBy(*RAW_KEY).agg(
        latest_valid.alias("_sound"), latest_pull_agg(terms).alias("_any")
    )
    pull_used = (
        F.when(F.isnull("_sound"), "unsound")
        .when(F.col("_sound") == F.col("_any"), "newest")
        .otherwise("earlier")
    )
    selected_df = latest_df.withColumns(
        {"_pull": F.coalesce("_sound", "_any"), "pull_used": pull_used}
    )
    pulls_df = selected_df.select(*RAW_KEY, "_pull.*", "pull_used")
    return rank_pulls(pulls_df, terms, keep=["batch_date", "pull_used"])


def rank_merged_spellings(raw_df: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Rank by the latest pulls after normalizing each region name to its preferred spelling."""
    name_mapping_df = (
        name_variants(raw_df).filter("geoname != preferred_name").drop("row_count")
    )
    # Materialize the mapping so Spark knows its size and can broadcast it if it is small. Otherwise
    # the join is between two plain scans, which lets Spark split a skewed region's partition.
    joined_df = raw_df.join(materialize(name_mapping_df), "geoname", "left")
    normalized_df = joined_df.withColumn(
        "geoname", F.coalesce("preferred_name", "geoname")
    )
    return rank_pulls(get_latest_pulls(normalized_df, terms), terms)
