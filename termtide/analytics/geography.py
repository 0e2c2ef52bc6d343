"""Rankings rolled up to world zones and to every level of the area hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from termtide.functions.shares import rank_in_row
from termtide.model import DEFAULT_TERMS, Term, Terms
from termtide.operators.reshape import Fields, explode_variants, explode_per_term
from termtide.operators.searches import rank_counts, weekly_counts
from termtide.workspace import materialize

_ZONE_WEEK_KEY = ("scope", "world_zone", "start_date")

# Lineages converge on a few ancestors, so the ancestor join key is salted to reduce skew.
_SALT_BUCKETS = 1_024


def rank_terms_by_zone(
    series: DataFrame, areas: DataFrame, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Rank terms by population-weighted share per week, for each zone and worldwide.

    Sums and ranks use only integer arithmetic, so exact ties are preserved regardless of row
    order. Worldwide totals are rolled up from the zone totals.
    """
    populated_areas = areas.filter("population > 0").selectExpr(
        "geoname AS country",
        "coalesce(world_zone, 'unknown') AS world_zone",
        "CAST(population AS DECIMAL(19, 0)) AS _people",
    )
    agg_exprs = {}
    for column in terms.columns:
        agg_exprs[f"_regions_{column}"] = f"count(`{column}`)"
        agg_exprs[f"_weight_{column}"] = f"sum(IF(`{column}` IS NULL, NULL, _people))"
        agg_exprs[f"_weighted_{column}"] = f"sum(`{column}` * _people)"
    zones = series.join(populated_areas, "country").groupBy("world_zone", "start_date")
    zones = zones.agg(*[F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()])

    scopes = [
        {"scope": F.lit("zone"), "world_zone": "world_zone"},
        {"scope": F.lit("world"), "world_zone": F.lit("all")},
    ]
    by_scope = explode_variants(zones, ["start_date", *agg_exprs], scopes).groupBy(
        *_ZONE_WEEK_KEY
    )
    sums = by_scope.agg(*[F.sum(name).alias(name) for name in agg_exprs])
    means = sums.withColumns(
        {c: _fixed_point_ratio(f"_weighted_{c}", f"_weight_{c}") for c in terms.columns}
    )

    def rank_fields(term: Term) -> Fields:
        column = term.column
        return {
            "regions": f"_regions_{column}",
            "weighted_share": F.expr(
                f"double(_weighted_{column}) / double(_weight_{column})"
            ),
            "rank": rank_in_row(term, terms),
        }

    return explode_per_term(means, _ZONE_WEEK_KEY, terms, rank_fields).filter(
        "regions > 0"
    )


def rank_terms_by_area_hierarchy(
    search_log: DataFrame, areas: DataFrame, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Rank terms per week for each area in ``areas``, including searches from its descendants.

    Searches are pre-aggregated per area, so only weekly counts are rolled up the hierarchy.
    """
    area_counts = weekly_counts(search_log, terms, listed_only=True).join(
        build_area_lineage(areas), "geoname"
    )
    exploded = area_counts.select(
        F.explode("lineage_names").alias("geoname"), "start_date", *terms.columns
    )
    totals = exploded.groupBy("geoname", "start_date").agg(
        *[F.sum(column).alias(column) for column in terms.columns]
    )
    return rank_counts(totals, ["geoname", "start_date"], terms)


def build_area_lineage(areas: DataFrame) -> DataFrame:
    """Map each ``geoname`` to ``lineage_names``: itself and its distinct ancestors in ``areas``.

    Uses pointer jumping: each iteration extends an incomplete lineage with that of its next
    ancestor, so lineages double in length and depth d takes about log2(d) iterations. A lineage is
    complete when it reaches a null or unknown parent, or revisits an area, which indicates a cycle.
    """
    lineages = areas.select(
        "geoname",
        F.array("geoname").alias("lineage_names"),
        F.col("parent_geoname").alias("_next"),
    )
    while True:
        salt = F.pmod(F.hash("geoname"), F.lit(_SALT_BUCKETS))
        pending = lineages.filter("_next IS NOT NULL").withColumn("_salt", salt)
        join_keys = pending.select("_next", "_salt").distinct()
        ancestor_lineages = join_keys.join(
            lineages.toDF("_next", "_more", "_after"), "_next"
        )
        extended = pending.join(ancestor_lineages, ["_next", "_salt"], "left")
        extended = extended.select("geoname", _merge_lineage(), _next_ancestor())
        observation = Observation()
        updated = lineages.filter("_next IS NULL").union(extended)
        lineages = materialize(
            updated.observe(observation, F.count("_next").alias("unfinished"))
        )
        if not observation.get["unfinished"]:
            return lineages.drop("_next")


def _fixed_point_ratio(dividend: str, divisor: str) -> Column:
    """A ratio of two whole numbers as a sortable pair: its whole part and 18 decimal places."""
    integer_part = f"{dividend} div {divisor}"
    fractional_part = f"{dividend} % {divisor} * {10**18} div {divisor}"
    return F.expr(
        f"IF({divisor} IS NULL, NULL, struct({integer_part}, {fractional_part}))"
    )


def _merge_lineage() -> Column:
    return F.coalesce(F.array_union("lineage_names", "_more"), "lineage_names")


def _next_ancestor() -> Column:
    return F.when(~F.arrays_overlap("lineage_names", "_more"), F.col("_after"))
