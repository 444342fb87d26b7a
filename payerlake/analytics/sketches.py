"""Approximate aggregations using mergeable sketches: each task shuffles a fixed-size summary instead of its rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
    year,
)

from payerlake.functions.clinical import diagnosis_group, is_denied
from payerlake.functions.dates import month_start
from payerlake.functions.numbers import sum_money_or_zero

# 2^14 registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 4_000


def estimate_claimant_counts(fact_claims: DataFrame) -> DataFrame:
    """Estimate distinct patients per diagnosis group by month, year and overall by merging monthly HLL sketches."""
    # Hash the ids first because the sketch ignores empty strings.
    group = diagnosis_group().alias("diagnosis_group")
    month = month_start("claim_date").alias("month")
    monthly_sketches = fact_claims.groupBy(group, month).agg(
        count("*").alias("claims"),
        hll_sketch_agg(xxhash64("patient_id"), HLL_LOG_REGISTERS).alias("patients"),
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("diagnosis_group", "period")
        .agg(
            F.sum("claims").alias("claim_count"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
        )
    )


def _estimate_percentiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact group ``size`` and an ``estimate`` (always a value from the group) per group and percentile."""
    estimates = percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    return (
        df.groupBy(group_col)
        .agg(
            count("*").alias("size"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select(group_col, "size", explode("estimates").alias("percentile", "estimate"))
    )


def estimate_member_spend_percentiles(
    fact_claims: DataFrame, percentiles: Sequence[int] = (50, 80, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of annual spend per patient, for use as high-cost thresholds."""
    annual_spend = fact_claims.groupBy(
        year("claim_date").alias("year"), "patient_id"
    ).agg(sum_money_or_zero("approved_amount").alias("spend"))
    estimates = _estimate_percentiles(annual_spend, "year", "spend", percentiles)
    return estimates.selectExpr(
        "year", "percentile", "size AS patients", "estimate AS approx_spend"
    )


def estimate_claim_size_percentiles(
    fact_claims: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Estimate claim amount percentiles for each procedure."""
    priced_claims = fact_claims.filter(
        "procedure_code IS NOT NULL AND claim_amount IS NOT NULL"
    )
    estimates = _estimate_percentiles(
        priced_claims, "procedure_code", "claim_amount", percentiles
    )
    return estimates.selectExpr(
        "procedure_code",
        "percentile",
        "size AS claim_count",
        "estimate AS approx_amount",
    )


def find_heavy_hitter_providers(
    fact_claims: DataFrame, share: float = 0.01
) -> DataFrame:
    """Return every provider with more than ``share`` of all denials, and none with less than ``share / 2``.

    The frequent-items sketch's error is below 4 / max_items_tracked of the total, which is under a tenth of ``share``.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(40 / share)
    return (
        fact_claims.filter(is_denied() & isnotnull("provider_id"))
        .selectExpr(
            f"approx_top_k(provider_id, {top_k}, {max_items_tracked}) AS top",
            "count(*) AS total_denied",
        )
        .selectExpr("inline(top) AS (provider_id, approx_denied)", "total_denied")
        .filter(col("approx_denied") >= col("total_denied") * (0.75 * share))
    )
