"""User segmentation by trading frequency, transaction size and source currency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    struct,
)

from tallyhouse.functions.cleaning import clean_currency_code, finite_or_null, is_dollar
from tallyhouse.sources.scratch import materialize, materialize_with_count

FEATURES = ("log_count", "mean_log_usd", "dollar_share")

# K-means converges once no centroid moves further than this. Small enough for tight clusters too.
_CONVERGENCE_TOLERANCE = 1e-8
_MAX_ITERATIONS = 40

# A standard deviation below this threshold is floating-point summation noise.
_MIN_STDDEV = 1e-9


def build_trading_profiles(facts: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each user from facts with a positive USD amount."""
    return (
        facts.filter(
            col("user_id").isNotNull() & (finite_or_null(col("amount_usd")) > 0)
        )
        .groupBy("user_id")
        .agg(
            log(count("*")).alias("log_count"),
            avg(log("amount_usd")).alias("mean_log_usd"),
            avg(is_dollar(clean_currency_code("source_currency")).cast("int")).alias(
                "dollar_share"
            ),
        )
    )


def segment_users(facts: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each user's trading profile and `segment`, using k-means on standardized features.

    Centroids are fitted to the distinct profiles, weighted by user count. Each user is then
    assigned to the nearest centroid. Segments are numbered by ascending trading frequency.
    """
    profiles = materialize(build_trading_profiles(facts), "profiles")
    features = _standardize_features(profiles)
    points = profiles.groupBy(array(*features).alias("point")).agg(
        count("*").alias("users")
    )
    points, num_points = materialize_with_count(points, "points")
    if num_points < 2:
        return profiles.withColumn("segment", lit(0))
    k_means = KMeans(k=min(num_segments, num_points), weightCol="users", seed=seed)
    k_means.setParams(
        initSteps=num_segments, maxIter=_MAX_ITERATIONS, tol=_CONVERGENCE_TOLERANCE
    )
    model = k_means.fit(points.withColumn("features", array_to_vector("point")))
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    distances = array(
        *(
            sum(
                (feature - coord) ** 2
                for feature, coord in zip(features, centroid, strict=True)
            )
            for centroid in sorted(centroids)
        )
    )
    nearest_index = array_position(distances, array_min(distances)) - 1
    return profiles.withColumn("segment", nearest_index.cast("int"))


def _standardize_features(profiles: DataFrame) -> list[Column]:
    """Return a z-score column for each feature, or 0 for a constant feature."""
    stats = profiles.agg(*(struct(avg(name), stddev_pop(name)) for name in FEATURES))
    return [
        (col(name) - mean) / stddev if (stddev or 0) > _MIN_STDDEV else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats.first(), strict=True)
    ]
