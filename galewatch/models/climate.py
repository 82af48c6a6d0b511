"""K-means clustering of cities into climate types by their long-term weather averages."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.plans.checkpoints import measure
from galewatch.plans.execution import run_concurrently
from galewatch.warehouse.star import with_city_names

CLIMATE_FEATURES = {
    "mean_temp_max": "temp_max",
    "mean_temp_min": "temp_min",
    "mean_precipitation": "precipitation_sum",
    "mean_wind": "wind_speed_max",
}


def city_climates(cities: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute mean temperatures, precipitation and wind per city, dropping cities missing any."""
    means = facts.groupBy("city_id").agg(
        *(
            F.try_divide(F.sum(source).cast("double"), F.count(source)).alias(name)
            for name, source in CLIMATE_FEATURES.items()
        )
    )
    return with_city_names(means.dropna(), cities).select(
        "city_name", *CLIMATE_FEATURES
    )


def cluster_climates(
    climates: DataFrame, num_clusters: int = 5, num_inits: int = 3
) -> DataFrame:
    """Add a `cluster_id` from 0 to `num_clusters` - 1.

    Features are standardised to have equal weight. A single run can reach a local optimum that
    merges two true clusters and splits a third, so the lowest-cost of `num_inits` runs is used.
    """
    measured = measure(climates)
    if not measured.count:
        return measured.rows.withColumn("cluster_id", F.lit(0))
    feature_stats = measured.rows.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in CLIMATE_FEATURES)
    ).first()
    scaled_features = (
        (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(CLIMATE_FEATURES, feature_stats)
    )
    features_df = measured.rows.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    def fit(seed: int) -> KMeansModel:
        # The default block solver fails when there are fewer distinct cities than clusters.
        kmeans = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01, solver="row")
        return kmeans.setPredictionCol("cluster_id").fit(features_df)

    models = run_concurrently(
        climates.sparkSession, *(partial(fit, seed) for seed in range(num_inits))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
