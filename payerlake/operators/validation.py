"""Validate raw string records against a contract, in a single projection over the table.

A `Contract` lists `Field`s. Each field has a type and any number of `Rule`s, and yields at most one error:
``required``, then ``type``, then its first failing rule. Built-in types and rules are in
`payerlake.operators.rules`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    elt,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from payerlake.functions.columns import quoted, select_with_pushdown_barrier
from payerlake.functions.numbers import zero_if_null, ratio
from payerlake.functions.text import NULL_TOKENS, json_object, null_if_token

Message = str | Callable[[Column], Column]


class Cell(NamedTuple):
    """One field of a row: its ``text`` after applying null tokens and defaults, and its typed ``value``."""

    text: Column
    value: Column


@dataclass(frozen=True)
class FieldType:
    """``parse`` converts text to a typed value, or null on failure. A callable ``message`` receives the text."""

    parse: Callable[[Column], Column]
    message: Message


@dataclass(frozen=True)
class Rule:
    """The ``breached`` predicate receives the field's `Cell`, then those of the earlier fields named in ``against``.

    The rule is skipped if the field is null or any of those fields failed validation.
    """

    code: str
    breached: Callable[..., Column]
    message: Message
    against: tuple[str, ...] = ()


TEXT = FieldType(lambda text: text, "Input should be a valid string")


@dataclass(frozen=True)
class Field:
    """A contract field. ``default`` is the text substituted for null before parsing."""

    name: str
    type: FieldType = TEXT
    rules: Sequence[Rule] = ()
    required: bool = True
    default: str | None = None

    @property
    def errors(self) -> list[tuple[str, Message]]:
        """The code and message of every possible error, in evaluation order."""
        rule_errors = [(rule.code, rule.message) for rule in self.rules]
        return [
            ("required", self.type.message),
            ("type", self.type.message),
            *rule_errors,
        ]


@dataclass(frozen=True)
class Contract:
    """The schema of one record type. Its column expressions are built once and reused for every batch."""

    name: str
    fields: Sequence[Field]
    null_tokens: Sequence[str] = NULL_TOKENS

    def __post_init__(self) -> None:
        for index, field in enumerate(self.fields):
            unresolved = {name for rule in field.rules for name in rule.against} - set(
                self.field_names[:index]
            )
            if unresolved:
                raise ValueError(
                    f"rules of {field.name} need {sorted(unresolved)}, which must be earlier fields"
                )

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    def validate(self, df: DataFrame) -> "Validation":
        """Validate a batch or streaming DataFrame. Missing fields are null, and extra columns are passed through."""
        input_cols = df.columns
        context_cols = [
            quoted(name) for name in input_cols if name not in self.field_names
        ]
        cast_exprs = [
            f"CAST({quoted(name) if name in input_cols else 'NULL'} AS STRING) AS _given_{index}"
            for index, name in enumerate(self.field_names)
        ]
        parsed_df = (
            df.selectExpr(*context_cols, *cast_exprs)
            .select(*context_cols, *self._sent)
            .select("*", *self._values)
        )
        return Validation(self, parsed_df, context_cols)

    @cached_property
    def _sent(self) -> list[Column]:
        indices = range(len(self.fields))
        return [
            null_if_token(f"_given_{index}", self.null_tokens).alias(f"_sent_{index}")
            for index in indices
        ]

    @cached_property
    def _cells(self) -> dict[str, Cell]:
        cells = {}
        for index, field in enumerate(self.fields):
            raw_text = col(f"_sent_{index}")
            text = (
                raw_text
                if field.default is None
                else coalesce(raw_text, lit(field.default))
            )
            cells[field.name] = Cell(text, col(f"_value_{index}"))
        return cells

    @cached_property
    def _values(self) -> list[Column]:
        return [
            field.type.parse(self._cells[field.name].text).alias(f"_value_{index}")
            for index, field in enumerate(self.fields)
        ]

    @cached_property
    def errors(self) -> dict[str, Column]:
        """For each field, the index of its error in `Field.errors`, or null if it is valid."""
        errors: dict[str, Column] = {}
        for field in self.fields:
            cell = self._cells[field.name]
            error = when(isnull(cell.text), 0 if field.required else None).when(
                isnull(cell.value), 1
            )
            for error_index, rule in enumerate(field.rules, start=2):
                is_violated = rule.breached(
                    cell, *[self._cells[name] for name in rule.against]
                )
                for name in rule.against:
                    is_violated = isnull(errors[name]) & is_violated
                error = error.when(is_violated, error_index)
            errors[field.name] = error
        return errors

    @cached_property
    def failed_fields(self) -> Column:
        """The comma-separated names of a parsed row's failing fields; empty if there are none."""
        return concat_ws(
            ",", *[when(isnotnull(error), name) for name, error in self.errors.items()]
        )

    @cached_property
    def is_valid(self) -> Column:
        return isnull(coalesce(*self.errors.values())).alias("is_valid")

    @cached_property
    def rejection_reason(self) -> Column:
        """All errors of a validated row in field order, each formatted as ``('<field>',): <message>``."""
        errors = []
        for index, field in enumerate(self.fields):
            text = self._cells[field.name].text
            messages = [
                message(text) if callable(message) else lit(message)
                for _, message in field.errors
            ]
            errors.append(
                concat(
                    lit(f"('{field.name}',): "),
                    elt(expr(f"_error_{index} + 1"), *messages),
                )
            )
        return concat_ws("; ", *errors)


def rejection_metrics() -> list[Column]:
    """Return aggregates over ``is_valid``, for use with `groupBy` or, without an extra pass, `DataFrame.observe`."""
    rows_in = count("*")
    rows_rejected = expr("count_if(NOT is_valid)")
    rate = zero_if_null(ratio(rows_rejected, rows_in))
    return [
        rows_in.alias("rows_in"),
        rows_rejected.alias("rows_rejected"),
        rate.alias("rejection_rate"),
    ]


@dataclass(frozen=True)
class Validation:
    """Parsed rows and views of their validation results. Each view keeps the input's extra columns (``context``).

    Every view re-runs validation, which is cheaper than caching the rows.
    """

    contract: Contract
    parsed: DataFrame
    context: Sequence[str]

    def accepted(self) -> DataFrame:
        """Return the valid rows with typed values."""
        value_exprs = [
            f"_value_{index} AS {quoted(name)}" for index, name in self._places
        ]
        return (
            self._values_with(self.contract.is_valid)
            .filter("is_valid")
            .selectExpr(*self.context, *value_exprs)
        )

    def rejected(self) -> DataFrame:
        """Return the invalid rows, each with a ``rejection_reason`` and its fields as a JSON ``raw_record``."""
        raw_record = json_object(
            *[expr(f"_sent_{index} AS {quoted(name)}") for index, name in self._places]
        )
        return self._invalid().select(
            *self.context,
            self.contract.rejection_reason.alias("rejection_reason"),
            raw_record.alias("raw_record"),
        )

    def outcomes(self) -> DataFrame:
        """Return every row with ``is_valid``, its comma-separated ``failed_fields`` and, if valid, its typed values."""
        value_exprs = [
            f"if(_failed = '', _value_{index}, NULL) AS {quoted(name)}"
            for index, name in self._places
        ]
        return self._values_with(
            self.contract.failed_fields.alias("_failed")
        ).selectExpr(
            *self.context,
            "_failed = '' AS is_valid",
            "nullif(_failed, '') AS failed_fields",
            *value_exprs,
        )

    def field_errors(self) -> DataFrame:
        """Return one row per failing field, with ``field_name``, ``error_code`` and ``raw_value``."""
        errors = [
            struct(
                lit(field.name).alias("field_name"),
                get(
                    lit([code for code, _ in field.errors]), col(f"_error_{index}")
                ).alias("error_code"),
                col(f"_sent_{index}").alias("raw_value"),
            )
            for index, field in enumerate(self.contract.fields)
        ]
        return (
            self._invalid()
            .select(*self.context, inline(array(*errors)))
            .filter("error_code IS NOT NULL")
        )

    def rejection_rates(self, *group_cols: str) -> DataFrame:
        """Return ``rows_in``, ``rows_rejected`` and ``rejection_rate`` per group. The rate is 0 for empty input."""
        return (
            self._values_with(self.contract.is_valid)
            .groupBy(*group_cols)
            .agg(*rejection_metrics())
        )

    def _values_with(self, status_col: Column) -> DataFrame:
        return select_with_pushdown_barrier(
            self.parsed,
            *self.context,
            *[f"_value_{index}" for index, _ in self._places],
            status_col,
        )

    def _invalid(self) -> DataFrame:
        """Return the invalid rows with each field's raw text and error index."""
        errors = {
            f"_error_{index}": self.contract.errors[name]
            for index, name in self._places
        }
        raw_cols = [f"_sent_{index}" for index, _ in self._places]
        validated_df = select_with_pushdown_barrier(
            self.parsed,
            *self.context,
            *raw_cols,
            *[error.alias(name) for name, error in errors.items()],
        )
        return select_with_pushdown_barrier(
            validated_df.filter(f"coalesce({', '.join(errors)}) IS NOT NULL"), "*"
        )

    @property
    def _places(self) -> list[tuple[int, str]]:
        return list(enumerate(self.contract.field_names))
