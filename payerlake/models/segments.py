"""K-means segmentation of members by spend and utilisation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expm1,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from payerlake.functions.numbers import sum_money, zero_if_null
from payerlake.runtime import materialize

MEASURES = ("total_approved", "claim_count", "encounter_count", "readmissions")


def compute_member_utilisation(
    members: DataFrame, fact_claims: DataFrame, fact_encounters: DataFrame
) -> DataFrame:
    """Compute the `MEASURES` for every member, defaulting to 0 for members with no utilisation."""
    claim_totals = fact_claims.groupBy("patient_id").agg(
        sum_money("approved_amount").alias("total_approved"),
        count("*").alias("claim_count"),
    )
    encounter_totals = fact_encounters.groupBy("patient_id").agg(
        count("*").alias("encounter_count"),
        count_if("is_readmission").alias("readmissions"),
    )
    utilisation = members.join(claim_totals, "patient_id", "left").join(
        encounter_totals, "patient_id", "left"
    )
    return utilisation.select(
        "patient_id", *[zero_if_null(name).alias(name) for name in MEASURES]
    )


def _clipped_log1p(col_name: str) -> Column:
    return log1p(greatest(col(col_name).cast("double"), lit(0.0)))


def with_segments(
    utilisation: DataFrame, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``segment`` by clustering the log-transformed measures, standardised across all members."""
    utilisation = materialize(utilisation, "member-usage")
    log_measures = [_clipped_log1p(name) for name in MEASURES]
    moments = utilisation.select(
        *[struct(avg(value), stddev_pop(value)) for value in log_measures]
    ).first()
    if not any(stddev for _, stddev in moments):
        return utilisation.withColumn("segment", lit(0))
    z_scores = [
        (value - mean) / stddev
        for value, (mean, stddev) in zip(log_measures, moments, strict=True)
        if stddev
    ]
    features_df = utilisation.withColumn("features", array_to_vector(array(*z_scores)))
    model = KMeans(
        k=n_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def summarise_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, with the centroid converted from log scale to the original units."""
    centroid = [expm1(avg(_clipped_log1p(name))).alias(name) for name in MEASURES]
    return segmented.groupBy("segment").agg(count("*").alias("members"), *centroid)
