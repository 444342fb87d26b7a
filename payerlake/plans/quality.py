"""Data quality reports for source data and warehouse tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    count_distinct,
    count_if,
    isnull,
    length,
    lit,
    size,
    struct,
    when,
    year,
)

from payerlake.functions.columns import select_with_pushdown_barrier
from payerlake.functions.dates import REPORTING_CALENDAR, Calendar
from payerlake.functions.numbers import ratio
from payerlake.functions.text import NULL_TOKENS, null_if_empty
from payerlake.operators.constraints import (
    find_rule_violations,
    find_duplicate_keys,
    with_parents,
)
from payerlake.operators.history import get_current_keys
from payerlake.operators.merge import last_per_key
from payerlake.plans.entities import ARRIVAL_ORDER, ENTITIES, ENTITY_NAMES, Entity
from payerlake.plans.gate import MAX_REJECTION_RATE
from payerlake.runtime import create_literal_df
from payerlake.sources.csv_files import header_names


def sender_scorecard(
    raw_dfs: Mapping[str, DataFrame], threshold: float = MAX_REJECTION_RATE
) -> DataFrame:
    """Summarize rejections per entity and source file, counting batches where that file alone would fail the gate.

    ``commonest_failure`` is the most frequent set of failing fields, with ties broken alphabetically.
    """
    validated_dfs = [
        entity.contract.validate(raw_dfs[entity.name])
        .outcomes()
        .select(
            lit(entity.name).alias("entity"),
            "source_file",
            "batch_date",
            "failed_fields",
        )
        for entity in ENTITIES
    ]
    sender_keys = ["entity", "source_file"]
    counts_df = (
        reduce(DataFrame.unionByName, validated_dfs)
        .groupBy(*sender_keys, "batch_date", "failed_fields")
        .count()
    )
    batch_window = Window.partitionBy(*sender_keys, "batch_date")
    failure_window = Window.partitionBy(*sender_keys, "failed_fields")
    rows_in = F.sum("count")
    rows_rejected = F.sum(F.expr("if(failed_fields IS NULL, 0, count)"))
    return (
        counts_df.withColumn(
            "batch_rate",
            ratio(rows_rejected.over(batch_window), rows_in.over(batch_window)),
        )
        .withColumn("occurrences", rows_rejected.over(failure_window))
        .groupBy(*sender_keys)
        .agg(
            count_distinct("batch_date").alias("batches"),
            count_distinct(
                when(col("batch_rate") > threshold, col("batch_date"))
            ).alias("failing_batches"),
            rows_in.alias("rows_in"),
            rows_rejected.alias("rows_rejected"),
            ratio(rows_rejected, rows_in).alias("rejection_rate"),
            F.expr(
                "min_by(failed_fields, struct(-occurrences, failed_fields)) AS commonest_failure"
            ),
        )
    )


def calendar_coverage(
    silver_dfs: Mapping[str, DataFrame], calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Count silver claims and encounters by year and calendar coverage. Gold silently omits out-of-calendar rows."""
    fact_date_dfs = [
        silver_dfs[entity.name].select(
            lit(entity.name).alias("entity"), col(entity.fact_date).alias("day")
        )
        for entity in ENTITIES
        if entity.fact_date
    ]
    return (
        reduce(DataFrame.unionByName, fact_date_dfs)
        .groupBy(
            "entity",
            year("day").alias("year"),
            calendar.holds("day").alias("in_calendar"),
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "row_share",
            ratio("row_count", F.sum("row_count").over(Window.partitionBy("entity"))),
        )
    )


def reconcile(
    raw_dfs: Mapping[str, DataFrame], calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Reconcile raw row counts per entity and batch date.

    Each row counts as the first match of ``repeated``, ``rejected``, ``superseded``, ``outside_calendar`` or ``loaded``.
    """

    def validate_entity(entity: Entity) -> DataFrame:
        return (
            entity.contract.validate(raw_dfs[entity.name])
            .outcomes()
            .select(
                lit(entity.name).alias("entity"),
                *ARRIVAL_ORDER,
                col(entity.key).alias("key"),
                when(~col("is_valid"), struct(*ARRIVAL_ORDER)).alias("invalid_line"),
                (
                    calendar.holds(entity.fact_date) if entity.fact_date else lit(True)
                ).alias("in_calendar"),
            )
        )

    batch_keys = ["entity", "batch_date"]
    arrival_dfs = [
        raw_dfs[name].select(lit(name).alias("entity"), *ARRIVAL_ORDER)
        for name in ENTITY_NAMES
    ]
    input_counts_df = (
        reduce(DataFrame.unionByName, arrival_dfs)
        .groupBy(*batch_keys)
        .agg(
            F.count("*").alias("rows_in"),
            count_distinct("file_id", "record_no").alias("lines"),
        )
    )
    # Deduplicate to the latest valid row per key and one copy of each invalid row.
    deduplicated_counts_df = (
        last_per_key(
            reduce(DataFrame.unionByName, map(validate_entity, ENTITIES)),
            ["key", "entity", "invalid_line"],
            ARRIVAL_ORDER,
        )
        .groupBy(*batch_keys)
        .agg(
            F.expr("count_if(key IS NULL) AS rejected"),
            F.expr("count_if(key IS NOT NULL AND NOT in_calendar) AS outside_calendar"),
            F.expr("count_if(key IS NOT NULL AND in_calendar) AS loaded"),
        )
    )
    return (
        input_counts_df.join(deduplicated_counts_df, batch_keys, "left")
        .fillna(0)
        .selectExpr(
            *batch_keys,
            "rows_in",
            "rows_in - lines AS repeated",
            "rejected",
            "lines - rejected - outside_calendar - loaded AS superseded",
            "outside_calendar",
            "loaded",
        )
    )


def profile_columns(
    raw_dfs: Mapping[str, DataFrame], null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Compute each field's null, null-token, populated and distinct value counts, and its maximum value length."""
    fields, unpivoted_dfs = [], []
    for entity in ENTITIES:
        indexed_fields = list(enumerate(entity.contract.field_names, start=len(fields)))
        fields += [
            {"field": index, "entity": entity.name, "column_name": name}
            for index, name in indexed_fields
        ]
        stack_args = ", ".join(f"{index}, {name}" for index, name in indexed_fields)
        unpivoted_dfs.append(
            raw_dfs[entity.name].selectExpr(
                f"stack({len(indexed_fields)}, {stack_args}) AS (field, text)"
            )
        )
    text, count = col("text"), col("count")
    is_null_token = text.isin(*null_tokens)
    has_value = text.isNotNull() & ~is_null_token
    count_exprs = {
        "null_count": F.sum(when(text.isNull(), count)),
        "token_count": F.sum(when(is_null_token, count)),
        "value_count": F.sum(when(has_value, count)),
        "distinct_count": count_if(has_value),
    }
    profile_df = (
        reduce(DataFrame.unionByName, unpivoted_dfs)
        .groupBy("field", "text")
        .count()
        .groupBy("field")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.max(when(has_value, length(text))).alias("max_length"),
        )
    )
    fields_df = create_literal_df(
        profile_df.sparkSession, fields, "field int, entity string, column_name string"
    )
    return (
        fields_df.join(profile_df, "field", "left")
        .fillna(0, list(count_exprs))
        .drop("field")
    )


def detect_header_drift(deliveries_df: DataFrame) -> DataFrame:
    """Return deliveries whose ``file_text`` header has missing, extra or reordered columns versus the contract."""
    entity_col = col("entity")
    expected_columns = coalesce(
        *[
            when(entity_col == entity.name, lit(entity.contract.field_names))
            for entity in ENTITIES
        ]
    )
    id_cols = ["file_id", "batch_date", "entity", "source_file"]
    header = header_names(col("file_text")).alias("header")
    headers_df = select_with_pushdown_barrier(
        deliveries_df.filter(entity_col.isin(*ENTITY_NAMES)),
        *id_cols,
        expected_columns.alias("expected"),
        header,
    )
    extra_columns = array_except("header", "expected")
    return (
        headers_df.filter("header IS NOT NULL")
        .select(
            *id_cols,
            null_if_empty(array_join(array_except("expected", "header"), ",")).alias(
                "missing_columns"
            ),
            when(size(extra_columns) > 0, array_join(extra_columns, ",")).alias(
                "extra_columns"
            ),
            (
                array_intersect("header", "expected")
                != array_intersect("expected", "header")
            ).alias("reordered"),
        )
        .filter("missing_columns IS NOT NULL OR extra_columns IS NOT NULL OR reordered")
    )


def find_constraint_violations(
    patients_df: DataFrame,
    claims_df: DataFrame,
    encounters_df: DataFrame,
    raw_claims_df: DataFrame,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Find unique, not-null and foreign key constraint violations in silver and the raw claims feed."""
    patient_keys_df = get_current_keys(patients_df, "patient_id")
    encounter_keys_df = encounters_df.select("encounter_id", "patient_id")
    joined_claims_df = with_parents(
        claims_df,
        "claim_id",
        {"patient_id": patient_keys_df, "encounter_id": encounter_keys_df},
    )
    joined_encounters_df = with_parents(
        encounters_df, "encounter_id", {"patient_id": patient_keys_df}
    )
    claim_rules = {
        "amounts_not_null": F.expr("claim_amount IS NULL OR approved_amount IS NULL"),
        "claim_in_calendar": ~calendar.holds("claim_date"),
        "claim_has_patient": isnull("patient_id_parent"),
        "claim_has_encounter": F.expr(
            "encounter_id IS NOT NULL AND encounter_id_parent IS NULL"
        ),
        "claim_matches_encounter": F.expr(
            "patient_id <> encounter_id_parent.patient_id"
        ),
    }
    encounter_rules = {
        "encounter_in_calendar": ~calendar.holds("admit_date"),
        "encounter_has_patient": isnull("patient_id_parent"),
    }
    violation_dfs = [
        find_duplicate_keys(
            patients_df.filter("is_current"), "one_current_version", "patient_id"
        ),
        find_duplicate_keys(
            raw_claims_df, "claim_once_per_batch", "claim_id", within=["batch_date"]
        ),
        find_rule_violations(joined_claims_df, "claim_id", claim_rules),
        find_rule_violations(joined_encounters_df, "encounter_id", encounter_rules),
    ]
    return reduce(DataFrame.unionByName, violation_dfs)
