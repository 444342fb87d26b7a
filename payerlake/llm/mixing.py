"""Mix sources to target weights by ordering each source by hash and truncating it at its token budget.

The hash keys are uniform, so their leading bits range-partition every source about evenly without sampling. Documents
are sorted only within a range, and a prefix sum over the range totals gives each range's start offset. Even a source
with a third of the corpus is therefore spread over thousands of tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    get,
    least,
    lit,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from payerlake.llm.frames import pack_row, unpack_with_results, split_words
from payerlake.runtime import materialize


@dataclass(frozen=True)
class MixSettings:
    """The mix is ``share`` times the size of the corpus, and uses each source at most ``max_epochs`` times.

    ``range_bits`` controls the number of hash ranges per source and does not affect results.
    """

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    range_bits: int = 12


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, ordering sources by code point, nulls last."""
    cycle_idx = (row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1) % len(
        cycle
    )
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", get(lit(list(cycle)), cycle_idx))
    )


def _with_targets(
    source_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the token budget by weight, redistributing the excess from capped sources until no more hit the cap."""
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_null_safe_source_key())
        .agg(F.sum(col("weight").cast("double")).alias("weight"))
    )
    sources = materialize(
        source_sizes.join(source_weights, "origin", "left").fillna({"weight": 0.0}),
        "sources",
    )
    max_tokens = col("source_size") * settings.max_epochs
    weight = col("weight")
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight > max_tokens
        remaining_budget = F.sum("source_size") * settings.share - F.sum(
            when(is_capped, max_tokens).otherwise(0)
        )
        (next_tokens_per_weight,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            return sources.select(
                "origin",
                "source_size",
                least(weight * tokens_per_weight, max_tokens).alias("target"),
            )
        tokens_per_weight = next_tokens_per_weight


def _exclusive_running_sum(
    column: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(column).over(window) - col(column)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and the number of tokens ``taken`` from it.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``weights`` needs ``source`` and ``weight``. ``size`` is a
    row's token count and defaults to its word count. Each source contributes as many full epochs as fit in its target,
    then documents in hash order, with the last one taken partially so that the total equals the rounded target.

    A null source is treated like any other, and a source without a positive weight contributes nothing. Null or empty
    text has size 0, and long text is counted in full. Duplicate rows are counted separately. Hash ties are broken by
    ``doc_id``, nulls first, so results are deterministic. Empty input gives empty output. Other columns pass through
    unless they share a name with a result column.
    """
    size = F.size(split_words("text")) if size is None else size
    keyed_docs = docs.select(
        pack_row(docs),
        "doc_id",
        _null_safe_source_key(),
        coalesce(size.cast("long"), lit(0)).alias("size"),
        xxhash64(lit(settings.seed), "doc_id", "text").alias("key"),
    ).withColumn("range", shiftright("key", 64 - settings.range_bits))
    range_sizes = materialize(
        keyed_docs.groupBy("origin", "range").agg(F.sum("size").alias("size")), "ranges"
    )
    targets = _with_targets(
        range_sizes.groupBy("origin").agg(F.sum("size").alias("source_size")),
        weights,
        settings,
    )
    range_offsets = range_sizes.select(
        "origin",
        "range",
        _exclusive_running_sum("size", ["origin"], ["range"]).alias("start"),
    )
    range_budgets = (
        range_offsets.join(targets, "origin")
        .withColumn(
            "epochs", expr("bigint(round(target)) div greatest(source_size, 1)")
        )
        .withColumn(
            "room", expr("bigint(round(target)) - epochs * source_size - start")
        )
    )
    plan = (
        keyed_docs.join(range_budgets, ["origin", "range"], "left")
        .withColumn(
            "before",
            _exclusive_running_sum(
                "size", ["origin", "range"], ["key", "doc_id", "size"]
            ),
        )
        .withColumn(
            "taken", expr("epochs * size + least(size, greatest(room - before, 0))")
        )
    )
    return unpack_with_results(plan, "size", "source_size", "target", "taken")


def mix_documents(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Build the mixed corpus by repeating each row, unchanged, as many times as `plan_mix` specifies.

    Texts are never truncated. The one document per source that straddles the cutoff is included if at least half of it
    fits. Documents without words contribute no tokens and are dropped.
    """
    plan = plan_mix(
        docs.select(pack_row(docs).alias("document"), "doc_id", "text", "source"),
        weights,
        settings,
    )
    n_copies = expr("int((2 * taken + size) div greatest(2 * size, 1))")
    return plan.select("document", explode(array_repeat(lit(0), n_copies))).select(
        "document.*"
    )
