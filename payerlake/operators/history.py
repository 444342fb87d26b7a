"""SCD Type 2 history: one row per version of a key, valid in ``[effective_from, effective_to)``."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from payerlake.functions.text import content_hash, concat_non_null
from payerlake.operators.merge import last_per_key, with_surrogate_keys
from payerlake.operators.sequence import Sequences


def attribute_hash(attributes: Sequence[str]) -> Column:
    return content_hash(*attributes).alias("attribute_hash")


def get_current_versions(history: DataFrame, key: str) -> DataFrame:
    """Return each key's current version, taking the highest surrogate key if several are marked current."""
    return last_per_key(history.filter("is_current"), [key], ["surrogate_key"])


def get_current_keys(history: DataFrame, key: str) -> DataFrame:
    return history.filter("is_current").select(key).distinct()


def get_current_with_durable_key(
    history: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Like `get_current_versions`, but add a unique, immutable durable key in the same pass.

    The durable key is the key's lowest surrogate key, which is stable because new ones are always higher.
    """
    current_version = max_by(
        struct(*history.drop(key).columns), expr("if(is_current, surrogate_key, NULL)")
    )
    per_key_df = history.groupBy(key).agg(
        F.min("surrogate_key").alias(output_col), current_version.alias("version")
    )
    return per_key_df.filter("version IS NOT NULL").select(key, output_col, "version.*")


def classify_changes(
    history: DataFrame, incoming_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Add ``change_type`` (new, changed or unchanged) and ``changed_fields``. Expects one incoming row per key."""
    current_df = get_current_versions(history, key).select(
        key, struct(*attributes).alias("_stored")
    )
    changed_fields = [
        when(expr(f"NOT ({name} <=> _stored.{name})"), name) for name in attributes
    ]
    change_type = (
        when(isnull("_stored"), "new")
        .when(isnull("changed_fields"), "unchanged")
        .otherwise("changed")
    )
    return (
        incoming_df.join(current_df, key, "left")
        .withColumn(
            "changed_fields",
            when(isnotnull("_stored"), concat_non_null(",", changed_fields)),
        )
        .withColumn("change_type", change_type)
        .drop("_stored")
    )


def _with_intervals(snapshots: DataFrame, key: str, initial_hash: Column) -> DataFrame:
    """Flag the snapshot rows that start a new version (``opens``), and add the end of each row's version."""
    asc_window, desc_window = (
        Window.partitionBy(key).orderBy(order("effective_from"))
        for order in (asc, desc)
    )
    previous_hash = coalesce(lag("attribute_hash").over(asc_window), initial_hash)
    later_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        snapshots.withColumn("opens", ~col("attribute_hash").eqNullSafe(previous_hash))
        .withColumn(
            "effective_to",
            F.min(expr("if(opens, effective_from, NULL)")).over(later_window),
        )
        .withColumn("is_current", isnull("effective_to"))
    )


def build_scd2_versions(snapshots: DataFrame, key: str) -> DataFrame:
    """Collapse snapshot rows into contiguous versions, starting a new one whenever ``attribute_hash`` changes.

    There must be one row per key and ``effective_from``, so a key's window is bounded by the number of loads.
    """
    return _with_intervals(snapshots, key, lit(None)).filter("opens").drop("opens")


def compute_history_changes(
    history: DataFrame, snapshots: DataFrame, key: str
) -> DataFrame:
    """Compute the change set for any number of loads in one pass, with one row per non-stale snapshot row.

    Rows flagged ``opens`` are new versions and have an unused surrogate key. Current versions record when their key
    was ``last_seen``, changed or not; snapshot rows older than that are stale and are ignored.
    """
    current_df = get_current_versions(history, key).selectExpr(
        key, "attribute_hash AS _stored_hash", "last_seen"
    )
    recent_df = snapshots.join(current_df, key, "left").filter(
        "last_seen IS NULL OR effective_from >= last_seen"
    )
    key_window = Window.partitionBy(key)
    changes = _with_intervals(recent_df, key, col("_stored_hash")).withColumns(
        {
            "last_seen": F.max("effective_from").over(key_window),
            "first_change": F.min(expr("if(opens, effective_from, NULL)")).over(
                key_window
            ),
        }
    )
    keyed_df = with_surrogate_keys(
        changes, "surrogate_key", [key, "effective_from"], history
    )
    return keyed_df.select(*history.columns, "opens", "first_change")


def apply_changes(
    history: DataFrame,
    changes: DataFrame,
    key: str,
    copartition: Callable[[DataFrame], DataFrame] = lambda df: df,
    copartition_for_join: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the history with the output of `compute_history_changes` applied.

    ``copartition`` may partition rows to match the history. If given, ``copartition_for_join`` is used instead for
    the rows that are joined to the history.
    """
    key_updates = changes.filter("effective_from = last_seen").selectExpr(
        key, "last_seen AS _seen", "first_change"
    )
    updated_df = history.join(
        (copartition_for_join or copartition)(key_updates), key, "left"
    ).withColumns(
        {
            "last_seen": expr("if(is_current, coalesce(_seen, last_seen), last_seen)"),
            "effective_to": expr(
                "if(is_current, coalesce(first_change, effective_to), effective_to)"
            ),
            "is_current": expr("is_current AND first_change IS NULL"),
        }
    )
    return updated_df.select(*history.columns).union(
        copartition(changes.filter("opens").select(*history.columns))
    )


def find_history_issues(
    history: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per version and issue: gaps, overlaps, reversed intervals, wrong flags and redundant versions."""
    checks = {
        "gap": "effective_to < next.effective_from",
        "overlap": "next IS NOT NULL AND (effective_to IS NULL OR effective_to > next.effective_from)",
        "reversed": "effective_to < effective_from",
        "wrong_flag": "is_current = (effective_to IS NOT NULL)",
        "last_not_current": "next IS NULL AND NOT is_current",
        "no_change": " AND ".join(
            ["next IS NOT NULL", *[f"{name} <=> next.{name}" for name in attributes]]
        ),
    }
    issues = array(
        *[when(expr(condition), issue) for issue, condition in checks.items()]
    )
    return (
        Sequences.of(history, [key], ["effective_from", "surrogate_key"])
        .with_next(history, "effective_from", *attributes)
        .select("surrogate_key", key, explode(issues).alias("issue"))
        .filter("issue IS NOT NULL")
    )
