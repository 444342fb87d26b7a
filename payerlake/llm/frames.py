"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    lit,
    regexp_replace,
    split,
    struct,
    transform,
)

from payerlake.functions.columns import ColumnOrName, quoted
from payerlake.operators.skew import find_hot_keys, skew_join
from payerlake.runtime import materialize_counted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Row limit for broadcasting a table of a few numeric columns. It affects the query plan, never the results.
BROADCAST_ROWS_SETTING = "spark.payerlake.llm.broadcastRows"
MAX_BROADCAST_ROWS = 500_000


def empty_if_null(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def split_words(text: ColumnOrName) -> Column:
    """Return the words matching `WORD_PATTERN`, or an empty array for null text.

    Splitting on a plain space is twice as fast as extracting regex matches.
    """
    return array_remove(
        split(regexp_replace(empty_if_null(text), r"[\x09-\x0D]", " "), " "), ""
    )


def array_literal(value: Sequence, data_type: str) -> Column:
    """Build an array literal, sent to the JVM as one JSON string because `lit` would make a call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def bind_array_literal(
    value: Sequence, data_type: str, build_expr: Callable[[Column], Column]
) -> Column:
    """Apply ``build_expr`` to an `array_literal`, for expressions that read the array inside a loop.

    Spark evaluates projections over in-memory rows before constant folding, so it would reparse the JSON on every
    iteration. Binding it outside the loop parses it once per in-memory row, and once in total for rows from storage.
    """
    return get(transform(array(array_literal(value, data_type)), build_expr), 0)


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's intermediate columns."""
    return struct(*map(quoted, df.columns)).alias("row")


def unpack_with_results(df: DataFrame, *result_columns: str) -> DataFrame:
    """Unpack the `pack_row` struct and append ``result_columns``, which replace input columns of the same name."""
    input_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in input_columns), *result_columns
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Left- or inner-join ``df`` to a narrow lookup table with one row per join key.

    The lookup table is materialized and counted, then broadcast if it is small. Otherwise a shuffle join is used, with
    hot keys salted by the ``spread_by`` column. ``spread_by`` can be omitted when the keys in ``df`` are unique.
    """
    lookup, row_count = materialize_counted(lookup, "lookup")
    if row_count <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(MAX_BROADCAST_ROWS))
    ):
        return df.join(broadcast(lookup), key, how)
    if spread_by is None:
        return df.join(lookup, key, how)
    return skew_join(df, lookup, key, spread_by, find_hot_keys(df, key), how)


def with_trusted_flag(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Add a ``trusted`` column that is true when the row's ``doc_id`` is in ``trusted_ids``."""
    flags = trusted_ids.select("doc_id").distinct().withColumn("trusted", lit(True))
    return join_lookup(docs, flags, "doc_id").fillna({"trusted": False})
