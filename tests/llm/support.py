"""Test data and pure-Python reference implementations for the corpus tests. All texts, URLs and pages are synthetic."""

import random
import re
import string
import zlib
from collections.abc import Callable, Mapping
from itertools import combinations

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from payerlake.expected_sql import load_expected_sql
from payerlake.runtime import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "One two",
    "ONE  two\n",
    "É é İ ß a\xa0b c\u2003d \x1c \x85 \x00",
    "日本語のテキスト 🙂🙂 e\u0301",
    "a b\na b\n\n \n \na b\r\n#*$%&|<> " * 3,
    "w" * 5000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ta ri mo ken lu sha vi do ne par".split()


def make_df(spark, rows, schema: str) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_literal_df(spark, [dict(zip(columns, row)) for row in rows], schema)


def make_documents(spark, texts) -> DataFrame:
    return make_df(spark, enumerate(texts), "doc_id bigint, text string")


def reference_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def prose(chance: random.Random, words: int) -> str:
    def generate_word() -> str:
        stem = "".join(chance.choices(_SYLLABLES, k=chance.choice([1, 1, 2, 3, 4])))
        return stem + chance.choice([""] * 12 + [",", "."])

    return " ".join(generate_word() for _ in range(words)).capitalize()


def junk(chance: random.Random, words: int) -> str:
    """Generate low-quality text by corrupting synthetic prose in one of three ways."""
    tokens = prose(chance, words).split()
    return chance.choice(
        [" | ".join(tokens), "!! ".join(tokens).upper(), "$$$ ".join(tokens)]
    )


def reference_components(
    nodes: Mapping[int, object], has_edge: Callable[[object, object], bool]
) -> dict[int, tuple[int, int]]:
    """Return each node's connected component and degree, using brute-force pairwise comparison."""
    component, degree = {key: key for key in nodes}, dict.fromkeys(nodes, 0)
    for left, right in combinations(nodes, 2):
        if has_edge(nodes[left], nodes[right]):
            degree[left], degree[right] = degree[left] + 1, degree[right] + 1
            low, high = sorted((component[left], component[right]))
            if low != high:
                component = {
                    key: low if value == high else value
                    for key, value in component.items()
                }
    return {key: (component[key], degree[key]) for key in nodes}


def run_reference_sql(name: str, data_dir: str) -> list[dict]:
    """Run the named reference query in DuckDB and return its rows sorted by the first column."""
    conn = duckdb.connect()
    conn.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    for table in ("documents", "pages"):
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return (
        conn.sql(f"{load_expected_sql()[name]} ORDER BY 1").to_arrow_table().to_pylist()
    )
