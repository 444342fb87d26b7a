"""Null tokens, JSON payloads and content hashes of raw text."""

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    from_json,
    json_array_length,
    lit,
    nullif,
    schema_of_variant,
    sha2,
    shiftrightunsigned,
    struct,
    to_json,
    transform_values,
    when,
    xxhash64,
)

from payerlake.functions.columns import ColumnOrName, as_column

# Strings that represent null in source data. They are matched exactly, without trimming or case folding.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


@cache
def _cached_literals(*texts: str) -> list[Column]:
    """Build and cache literals, since each costs several JVM calls and every column needs the same tokens."""
    return [lit(text) for text in texts]


def null_if_token(text: ColumnOrName, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    value = as_column(text)
    return when(~value.isin(_cached_literals(*tokens)), value)


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(as_column(text), lit(""))


def concat_non_null(separator: str, parts: Iterable[Column]) -> Column:
    """Concatenate the non-null parts with a separator, returning null if all are null or the result is empty."""
    return null_if_empty(concat_ws(separator, *parts))


def json_object(*fields: ColumnOrName) -> Column:
    """Serialise the fields as a JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def parse_json_string_map(json_col: ColumnOrName) -> Column:
    """Parse a JSON object into a map, replacing non-string values with null. Return null for any other input."""

    def wrapped_array_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), json_col, lit(suffix)))

    def string_or_null(_: Column, value: Column) -> Column:
        return when(schema_of_variant(value) == "STRING", value.cast("string"))

    # Spark's parser stops after the first value. Wrap the input in an array and check its length to detect trailing text.
    is_single_value = (wrapped_array_length("]") == 1) & (
        wrapped_array_length(",0]") == 2
    )
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return when(
        is_single_value,
        transform_values(
            from_json(json_col, "map<string,variant>", strict_options), string_or_null
        ),
    )


def content_hash(*fields: ColumnOrName) -> Column:
    """Return the SHA-256 of the fields as JSON, which distinguishes nulls from empty strings and delimits fields."""
    return sha2(json_object(*fields), 256)


def hash_log_id(*key_columns: ColumnOrName) -> Column:
    """Return a deterministic 62-bit ID for a log row. It is never used as a join or deduplication key."""
    return shiftrightunsigned(xxhash64(*key_columns), 2)
