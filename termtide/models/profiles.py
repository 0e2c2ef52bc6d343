"""Region profiles (long-run mean shares of search interest) and their k-means segmentation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtide.functions.shares import all_shares_non_null, share_total
from termtide.model import DEFAULT_TERMS, Terms
from termtide.workspace import materialize

_MAX_FIT_ATTEMPTS = 10


def profile_columns(terms: Terms = DEFAULT_TERMS) -> list[str]:
    return [f"mean_{column}" for column in terms.columns]


def region_profiles(series: DataFrame, terms: Terms = DEFAULT_TERMS) -> DataFrame:
    """Compute each country's mean shares over weeks with no null shares and a positive total."""
    valid_weeks = series.filter(all_shares_non_null(terms) & (share_total(terms) > 0))
    aliases = zip(terms.columns, profile_columns(terms))
    return valid_weeks.groupBy("country").agg(
        *[F.avg(column).alias(name) for column, name in aliases]
    )


def segment_regions(
    profiles: DataFrame,
    terms: Terms = DEFAULT_TERMS,
    segments: int = 6,
    seed: int = 0,
    max_steps: int = 1_000,
) -> DataFrame:
    """Add a zero-based ``cluster_id`` by running k-means on the unscaled profiles.

    There are fewer clusters than ``segments`` only if there are fewer distinct profiles. Raises
    ``RuntimeError`` if no attempt converges within ``max_steps``.
    """
    profiles = materialize(profiles)
    columns = profile_columns(terms)
    num_clusters = profiles.select(*columns).distinct().limit(segments).count()
    if num_clusters < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector(F.array(*columns)))
    return (
        _fit_kmeans(features_df, num_clusters, seed, max_steps)
        .transform(features_df)
        .drop("features")
    )


def _fit_kmeans(
    features_df: DataFrame, num_clusters: int, seed: int, max_steps: int
) -> KMeansModel:
    """Fit k-means, retrying with a new seed on the rare non-convergence or empty cluster."""
    # One initialization step per cluster finds enough centroids even if most profiles are identical.
    kmeans = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=max_steps,
        predictionCol="cluster_id",
    )
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).fit(features_df)
        if model.summary.numIter < max_steps and all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"k-means did not converge on {num_clusters} clusters in {_MAX_FIT_ATTEMPTS} attempts"
    )
