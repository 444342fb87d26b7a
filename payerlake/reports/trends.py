"""Yearly and quarterly trend analyses for the report's summary page."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    first,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    month,
    row_number,
    struct,
    when,
)

from payerlake.functions.clinical import diagnosis_group, is_denied
from payerlake.functions.dates import month_index, quarter_start
from payerlake.functions.numbers import (
    MONEY_TOTAL_TYPE,
    growth_rate,
    sum_money,
    sum_money_or_zero,
    zero_if_null,
    percent,
    percent_of_count,
    ratio,
)
from payerlake.operators.ranking import rank_values
from payerlake.reports.business import member_spend, readmission_rates


def _top_members(
    spend: DataFrame, top_pcts: Sequence[int], within: Sequence[str]
) -> DataFrame:
    """Aggregate spend for the top N percent of members, for each N in ``top_pcts``. Includes ties at the cutoff."""
    ranked = rank_values(
        spend.withColumn("total_approved", zero_if_null("total_approved")),
        "total_approved",
        within,
    )
    top_ranked = ranked.withColumn("top_pct", explode(lit(list(top_pcts)))).filter(
        col("rank") <= percent_of_count("population", col("top_pct"))
    )
    top_approved = max_by("running_total", "rank")
    return top_ranked.groupBy(*within, "top_pct").agg(
        F.max("population").alias("members"),
        F.sum("ties").alias("top_members"),
        top_approved.cast(MONEY_TOTAL_TYPE).alias("top_approved"),
        ratio(top_approved, F.max("grand_total")).alias("cost_share"),
    )


def _prior_year_value(column: str) -> Column:
    """Return a column's value for the previous calendar year. Assumes one row per year."""
    return F.max(column).over(Window.orderBy("year").rangeBetween(-1, -1))


def top_member_cost_share(
    fact_claims: DataFrame, dim_patient: DataFrame, top_pcts: Sequence[int] = (5, 10)
) -> DataFrame:
    """Compute the highest-cost members' share of total spend."""
    return _top_members(member_spend(fact_claims, dim_patient), top_pcts, within=())


def cost_concentration_drift(
    fact_claims: DataFrame, dim_patient: DataFrame, top_pct: int = 10
) -> DataFrame:
    """Compute the highest-cost members' share of each year's spend and its year-over-year change."""
    spend = member_spend(fact_claims, dim_patient, F.year("claim_date").alias("year"))
    share_change = col("cost_share") - _prior_year_value("cost_share")
    return _top_members(spend, [top_pct], within=["year"]).select(
        "year",
        "members",
        "top_members",
        "cost_share",
        share_change.alias("share_change"),
    )


def _ranked_conditions(
    fact_claims: DataFrame, period: Column, *extra_aggs: Column
) -> DataFrame:
    """Rank diagnosis groups by cost per ``period``. The rank, ``place``, is null for claims without a diagnosis.

    The window runs over rows aggregated by three-character code, not over individual claims.
    """
    group_costs = fact_claims.groupBy(
        period.alias("period"), diagnosis_group().alias("diagnosis_group")
    ).agg(sum_money_or_zero("approved_amount").alias("total_approved"), *extra_aggs)
    rank_window = Window.partitionBy("period").orderBy(
        isnull("diagnosis_group"), desc("total_approved"), "diagnosis_group"
    )
    return group_costs.withColumn(
        "place", when(isnotnull("diagnosis_group"), row_number().over(rank_window))
    )


def top_condition_share(fact_claims: DataFrame) -> DataFrame:
    """Return each quarter's top five diagnosis groups by cost, with their shares of the quarter's total spend."""
    quarter_total = F.sum("total_approved").over(Window.partitionBy("period"))
    return (
        _ranked_conditions(fact_claims, quarter_start("claim_date"))
        .withColumn("all_approved", quarter_total)
        .filter("place <= 5")
        .select(
            col("period").alias("quarter_start"),
            "place",
            "diagnosis_group",
            "total_approved",
            ratio("total_approved", "all_approved").alias("cost_share"),
            ratio(quarter_total, "all_approved").alias("top_five_share"),
        )
    )


def cost_trend_drivers(fact_claims: DataFrame) -> DataFrame:
    """Decompose the year-over-year cost change of each diagnosis group with claims in both years.

    The three effects sum to the total change: patient count (at prior-year cost per patient), claims per patient
    (at prior-year price), and price per claim.
    """
    yearly_metrics = struct("patients", "claim_count", "total_approved")
    prior_year_window = (
        Window.partitionBy("diagnosis_group").orderBy("year").rangeBetween(-1, -1)
    )
    cost_at_prior_patient_rate = col("patients") * ratio(
        "prior.total_approved", "prior.patients"
    )
    cost_at_prior_price = col("claim_count") * ratio(
        "prior.total_approved", "prior.claim_count"
    )
    return (
        fact_claims.groupBy(
            diagnosis_group().alias("diagnosis_group"),
            F.year("claim_date").alias("year"),
        )
        .agg(
            count_distinct("patient_id").alias("patients"),
            count("*").alias("claim_count"),
            sum_money_or_zero("approved_amount").alias("total_approved"),
        )
        .withColumn("prior", first(yearly_metrics).over(prior_year_window))
        .filter("prior IS NOT NULL")
        .withColumns(
            {
                "cost_change": expr("total_approved - prior.total_approved").cast(
                    MONEY_TOTAL_TYPE
                ),
                "patient_effect": cost_at_prior_patient_rate
                - col("prior.total_approved"),
                "frequency_effect": cost_at_prior_price - cost_at_prior_patient_rate,
                "price_effect": col("total_approved") - cost_at_prior_price,
            }
        )
        .drop("prior")
    )


def facility_readmission_trend(fact_encounters: DataFrame) -> DataFrame:
    """Compute each facility's quarterly readmission rate and its consecutive quarters above the network rate."""
    rates = readmission_rates(
        fact_encounters,
        "facility_id",
        quarter_start("admit_date").alias("quarter_start"),
    )
    network_rates = rates.groupBy("quarter_start").agg(
        percent(F.sum("readmissions"), F.sum("total_encounters")).alias(
            "network_rate_pct"
        )
    )
    facility_window = Window.partitionBy("facility_id").orderBy("quarter_start")
    quarter = floor(month_index("quarter_start") / 3)
    is_above = expr("readmission_rate_pct > network_rate_pct")
    continues_streak = (
        lag(when(is_above, quarter)).over(facility_window).eqNullSafe(quarter - 1)
    )
    streak_length = quarter - F.max("run_start").over(facility_window) + 1
    # The network rates have one row per calendar quarter, so they are safe to broadcast.
    return (
        rates.join(broadcast(network_rates), "quarter_start")
        .withColumn("run_start", when(~continues_streak, quarter))
        .select(
            "facility_id",
            "quarter_start",
            "total_encounters",
            "readmissions",
            "readmission_rate_pct",
            "network_rate_pct",
            "avg_length_of_stay",
            when(is_above, streak_length)
            .otherwise(0)
            .cast("int")
            .alias("quarters_above"),
        )
    )


def executive_summary(fact_claims: DataFrame, fact_encounters: DataFrame) -> DataFrame:
    """Summarize cost, growth, denials, cost concentration and readmissions, one row per year with claims."""
    year = F.year("claim_date")
    count_aggs = [count("*").alias("claims"), count_if(is_denied()).alias("denied")]
    costs = (
        _ranked_conditions(fact_claims, year, *count_aggs)
        .groupBy(col("period").alias("year"))
        .agg(
            sum_money("total_approved").alias("total_approved"),
            sum_money_or_zero(expr("if(place <= 5, total_approved, NULL)")).alias(
                "top_five"
            ),
            ratio(F.sum("denied"), F.sum("claims")).alias("denial_rate"),
        )
    )
    member_months = fact_claims.groupBy(year.alias("year")).agg(
        count_distinct(month("claim_date"), "patient_id").alias("member_months")
    )
    readmissions = fact_encounters.groupBy(F.year("admit_date").alias("year")).agg(
        ratio(count_if("is_readmission"), count("*")).alias("readmission_rate")
    )
    return (
        costs.join(member_months, "year")
        .join(readmissions, "year", "left")
        .select(
            "year",
            "total_approved",
            ratio("total_approved", "member_months").alias("pmpm"),
            growth_rate("total_approved", _prior_year_value("total_approved")).alias(
                "cost_growth"
            ),
            "denial_rate",
            ratio("top_five", "total_approved").alias("top_five_share"),
            "readmission_rate",
        )
    )
