"""Quality gate: block an entire batch from gold when it has too many invalid rows to be trusted."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, when

from payerlake.functions.numbers import zero_if_null, ratio
from payerlake.plans.entities import ENTITIES, Entity

# A batch is blocked from gold if any entity's rejection rate exceeds this threshold.
MAX_REJECTION_RATE = 0.10


def evaluate_quality_gate(
    raw_dfs: Mapping[str, DataFrame], threshold: float = MAX_REJECTION_RATE
) -> DataFrame:
    """Count input and rejected rows per batch date and entity in one pass, including entities with no rows.

    ``first_failed_entity`` is null if the batch passes the gate.
    """
    count_dfs = [
        entity.contract.validate(raw_dfs[entity.name])
        .rejection_rates("batch_date")
        .withColumn("feed", lit(entity.name))
        for entity in ENTITIES
    ]
    combined_df = reduce(DataFrame.unionByName, count_dfs)

    def aggregate_metrics(entity: Entity) -> Column:
        is_entity = col("feed") == entity.name
        rows_in, rows_rejected = (
            zero_if_null(F.sum(when(is_entity, col(name))))
            for name in ("rows_in", "rows_rejected")
        )
        rate = zero_if_null(ratio(rows_rejected, rows_in))
        return struct(
            lit(entity.name).alias("entity"),
            rows_in.alias("rows_in"),
            rows_rejected.alias("rows_rejected"),
            rate.alias("rejection_rate"),
            (rate <= threshold).alias("passed"),
        )

    batches_df = combined_df.groupBy("batch_date").agg(
        array(*map(aggregate_metrics, ENTITIES)).alias("entities")
    )
    first_failed_expr = (
        "get(filter(entities, one -> NOT one.passed), 0).entity AS first_failed_entity"
    )
    return batches_df.selectExpr("batch_date", "inline(entities)", first_failed_expr)
