"""Cluster commodities by supplier mix and mode of transport."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, lit

from quayledger.functions.aggregates import null_to_zero, sum_where
from quayledger.operators.lineage import materialize
from quayledger.session import run_concurrently
from quayledger.warehouse.facts import is_surcharged

FEATURES = ("target_share", "top_supplier_share", "air_share", "vessel_share")
SEEDS = (1, 2, 3)


def build_sourcing_features(imports: DataFrame) -> DataFrame:
    """Compute each commodity's value shares from the surcharged country, from its top supplier, by air and by sea."""
    supplier_totals = imports.groupBy("commodity", "cty_code").agg(
        F.sum("value_mo").alias("value"),
        sum_where(is_surcharged(), "value_mo").alias("target"),
        null_to_zero(F.sum("air_val_mo")).alias("air"),
        null_to_zero(F.sum("ves_val_mo")).alias("vessel"),
    )
    numerators = (F.sum("target"), F.max("value"), F.sum("air"), F.sum("vessel"))
    return supplier_totals.groupBy("commodity").agg(
        *(
            (numerator / F.sum("value")).alias(name)
            for name, numerator in zip(FEATURES, numerators, strict=True)
        )
    )


def assign_segments(features: DataFrame, num_segments: int) -> DataFrame:
    """Label each commodity with its k-means cluster, numbered by increasing exposure to the surcharged country.

    K-means can converge to a poor local optimum, so several seeds are tried and the lowest-cost model is used.
    """
    features = materialize(features)
    if features.isEmpty():
        return features.withColumn("segment", lit(0))
    vectors = features.select(array_to_vector(array(*FEATURES)).alias("features"))
    # The row solver, unlike the block solver, handles having fewer distinct points than clusters.
    estimators = [KMeans(k=num_segments, seed=seed, solver="row") for seed in SEEDS]
    models = run_concurrently(
        features.sparkSession, lambda estimator: estimator.fit(vectors), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return features.withColumn(
        "segment",
        _nearest_centroid(
            sorted(centroid.tolist() for centroid in best_model.clusterCenters())
        ),
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = array(
        *(
            sum(
                (col(name) - coord) ** 2
                for name, coord in zip(FEATURES, centroid, strict=True)
            )
            for centroid in centroids
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
