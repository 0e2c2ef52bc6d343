"""Change point detection for lasting level shifts in a region's search interest."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtide.model import DEFAULT_TERMS, Term
from termtide.models.kernels import find_optimal_breakpoints


def share_regimes(
    series: DataFrame, term: Term = DEFAULT_TERMS.demoted, penalty: float = 400
) -> DataFrame:
    """Split each country's non-null shares of a term into minimum-cost segments.

    The cost is the squared deviations from each segment's mean plus ``penalty`` per segment, so a
    higher penalty gives fewer segments. Gaps in the series are ignored. Only the breakpoint search
    runs in Python, on one array per country, whose size is bounded by the number of weeks.
    """

    @F.arrow_udf("array<int>")
    def find_breakpoints(shares: pa.Array) -> pa.Array:
        breakpoints = find_optimal_breakpoints(
            shares.flatten().to_numpy(), shares.value_lengths().to_numpy(), penalty
        )
        return pa.array(breakpoints, pa.list_(pa.int32()))

    week = F.struct("start_date", F.col(term.column).cast("double").alias("share"))
    non_null_weeks = series.filter(F.isnotnull(term.column))
    by_country = non_null_weeks.groupBy("country").agg(
        F.sort_array(F.collect_list(week)).alias("_weeks")
    )
    ends_sql = "slice(_at, 2, size(_at))"
    segments_sql = (
        f"transform({ends_sql}, (to, i) -> slice(_weeks, _at[i] + 1, to - _at[i]))"
    )
    segments = by_country.withColumn(
        "_at", find_breakpoints("_weeks.share")
    ).selectExpr("country", f"explode({segments_sql}) AS _segment")
    return segments.selectExpr(
        "country",
        "array_min(_segment.start_date) AS first_week",
        "array_max(_segment.start_date) AS last_week",
        "bigint(size(_segment)) AS weeks",
        "aggregate(_segment.share, 0D, (sum, share) -> sum + share) / size(_segment) AS mean_share",
    )
