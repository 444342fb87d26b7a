"""Named report queries that run against a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format

from payerlake.functions.dates import REPORTING_CALENDAR
from payerlake.inputs import (
    AS_OF,
    read_accepted_rows,
    dim_patient,
    read_existing_table,
    read_existing_silver,
    fact_claims,
    fact_encounters,
    create_seeded_warehouse,
)
from payerlake.operators.merge import last_per_key
from payerlake.plans.entities import ARRIVAL_ORDER, CLAIMS
from payerlake.plans.schemas import LAYERS
from payerlake.reports import business, health, measures, trends
from payerlake.reports.measures import FILTER_COLUMNS, explode_filters
from payerlake.reports.views import VIEWS, publish_views


def monthly_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly claim counts, total cost and cost per member with claims.

    Finance uses this to see whether cost growth comes from more members or from higher cost per member.
    """
    return VIEWS["monthly_cost_trend"].of(fact_claims(spark, data_dir))


def trend_first_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twelve months of the cost trend.

    A quick post-load check that the history starts when expected.
    """
    return monthly_cost_trend(spark, data_dir).limit(12)


def feed_to_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost trend directly from the raw claims feed, deduplicated to the latest valid row per claim.

    Use this to preview a feed before it is merged.
    """
    latest_claims = last_per_key(
        read_accepted_rows(spark, data_dir, CLAIMS), ["claim_id"], ARRIVAL_ORDER
    )
    return VIEWS["monthly_cost_trend"].of(
        latest_claims.filter(REPORTING_CALENDAR.holds("claim_date"))
    )


def chronic_condition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnosis groups ordered by spend.

    Care management uses this to decide which conditions justify a programme.
    """
    return VIEWS["chronic_condition_cost"].of(fact_claims(spark, data_dir))


def readmission_rate_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facilities ordered by readmission rate, with their average length of stay.

    A high rate, especially with short stays, flags a facility for quality review.
    """
    return VIEWS["readmission_rate_by_facility"].of(fact_encounters(spark, data_dir))


def patient_cost_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's spend rank and cumulative percentage of total cost.

    The highest-cost members are candidates for case management.
    """
    return VIEWS["patient_cost_ranking"].of(
        fact_claims(spark, data_dir), dim_patient(spark, data_dir)
    )


def enrollment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and chronic member counts by plan, age band and gender.

    Describes the population that products are priced for.
    """
    return VIEWS["enrollment_mix"].of(dim_patient(spark, data_dir))


def denial_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denied claim counts and amounts by month and provider.

    High denial counts indicate coding problems and lost revenue.
    """
    return VIEWS["denial_analysis"].of(fact_claims(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics for each year.

    Covers cost, growth, denials, the cost share of the top five conditions, and readmissions.
    """
    return trends.executive_summary(
        fact_claims(spark, data_dir), fact_encounters(spark, data_dir)
    )


def measure_pmpm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved cost and cost per member per month (PMPM): overall, by year and by quarter.

    Uses a ratio of sums, because averaging monthly ratios would overweight months with few members.
    """
    return measures.pmpm(
        measures.explode_periods(
            business.monthly_cost_trend(fact_claims(spark, data_dir))
        ),
        "period",
    )


def measure_cost_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year growth in approved cost.

    Offsets are in calendar months, so a comparison month with no claims yields null rather than a wrong value.
    """
    return measures.cost_growth(
        business.monthly_cost_trend(fact_claims(spark, data_dir))
    )


def measure_readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled readmission rate: overall, by facility and by encounter type.

    Uses a ratio of sums, because averaging facility rates would overweight small facilities.
    """
    rates = business.readmission_rates(
        fact_encounters(spark, data_dir), "facility_id", "encounter_type"
    )
    exploded = explode_filters(
        rates, {"facility": "facility_id", "type": "encounter_type"}
    )
    return measures.readmission_rate(exploded, *FILTER_COLUMNS)


def measure_top_cost_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and spend of the top members within 10% of cumulative cost: overall and by plan.

    A lower count means greater exposure to individual cases. The per-plan breakdown still uses the global ranking.
    """
    spend = business.member_spend(
        fact_claims(spark, data_dir), dim_patient(spark, data_dir)
    )
    return measures.top_cost_amount(
        explode_filters(business.rank_by_cost(spend), {"plan": "plan_type"}),
        *FILTER_COLUMNS
    )


def measure_denial_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled denial rate: overall, by month and by provider.

    Uses a ratio of sums, because averaging provider rates would overweight small providers.
    """
    denials = business.denial_analysis(fact_claims(spark, data_dir))
    exploded = explode_filters(
        denials, {"month": date_format("month", "yyyy-MM"), "provider": "provider_id"}
    )
    return measures.denial_rate(exploded, *FILTER_COLUMNS)


def pmpm_trailing_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PMPM over the trailing twelve calendar months for each month.

    A full year smooths out seasonality, which makes this the metric for pricing renewals.
    """
    return measures.trailing_pmpm(
        business.monthly_cost_trend(fact_claims(spark, data_dir))
    )


def top_member_cost_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of total spend from the top 5% and 10% of members by cost.

    This is an upper bound on the savings from managing those members.
    """
    return trends.top_member_cost_share(
        fact_claims(spark, data_dir), dim_patient(spark, data_dir)
    )


def cost_concentration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly share of spend from the top 10% of members by cost.

    A rising share means risk is becoming more concentrated, which informs reinsurance purchasing.
    """
    return trends.cost_concentration_drift(
        fact_claims(spark, data_dir), dim_patient(spark, data_dir)
    )


def top_condition_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five diagnosis groups by cost for each quarter.

    A condition that stays in the top five is a persistent cost driver.
    """
    return trends.top_condition_share(fact_claims(spark, data_dir))


def cost_trend_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each diagnosis group's year-over-year cost change into patient, frequency and price effects.

    Each effect calls for a different response: prevention, utilization review or price negotiation.
    """
    return trends.cost_trend_drivers(fact_claims(spark, data_dir))


def facility_readmission_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility's quarterly readmission rate with the network rate.

    The number of consecutive quarters above the network rate separates a persistent problem from random variation.
    """
    return trends.facility_readmission_trend(fact_encounters(spark, data_dir))


def _health_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    view = VIEWS[name]
    return view.of(
        *[read_existing_table(spark, data_dir, table) for table in view.tables]
    )


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all runs with their durations, newest first.

    A run with no finish time is still in progress or was killed.
    """
    return _health_view(spark, data_dir, "run_health")


def file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all file load attempts, newest first.

    Identifies the file and error that stopped a run at the bronze layer.
    """
    return _health_view(spark, data_dir, "file_health")


def latest_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of the latest load attempt for each source file.

    Any status other than SUCCESS means the source's data is going stale.
    """
    return _health_view(spark, data_dir, "latest_file_status")


def step_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed steps, newest first.

    Start here when debugging a failed run.
    """
    return _health_view(spark, data_dir, "step_failures")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejection reasons, most frequent first.

    A few reasons usually account for most rejected records and should be raised with the source owners.
    """
    return _health_view(spark, data_dir, "quarantine_summary")


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently started runs.

    The quickest way to confirm that loads are running.
    """
    return health.recent_runs(read_existing_table(spark, data_dir, "runs"))


def batch_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each batch succeeded on the first attempt, after retries or never, and any skipped days.

    Unresolved and skipped days are gaps in the warehouse that need a backfill.
    """
    return health.batch_recovery(read_existing_table(spark, data_dir, "runs"))


def step_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts and duration statistics for each step.

    Tail durations show which steps risk overrunning the nightly batch window.
    """
    return health.step_duration_profile(
        read_existing_table(spark, data_dir, "run_steps")
    )
