"""Helpers for referencing and selecting columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def select_with_pushdown_barrier(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select expensive columns while blocking predicate pushdown from downstream filters on them.

    Spark would push such a filter below a plain projection and recompute the columns in the predicate, but it
    cannot push one through a generator. A generator that uses all its input also starts a new method in the
    generated code, which keeps wide projections small enough for the JVM to compile.
    """
    return df.select(inline(array(struct(*columns))))
