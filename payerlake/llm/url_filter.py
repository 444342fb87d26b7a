"""Allow or block URLs: explicit rules first, then a logistic regression on hashed character n-grams.

Parsing, rules, features and scores are SQL expressions, so classifying a table takes one scan and no shuffle. Only
the features of a bounded sample of labelled URLs are collected to the driver, to fit the weights.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    exp,
    get,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sqrt,
    transform,
    translate,
    when,
    xxhash64,
)

from payerlake.functions.columns import select_with_pushdown_barrier
from payerlake.llm.fitting import minimise, sigmoid
from payerlake.llm.frames import (
    pack_row,
    empty_if_null,
    bind_array_literal,
    unpack_with_results,
)

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url_col: str) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) with A-Z lowercased; empty if absent."""
    return translate(
        regexp_extract(empty_if_null(url_col), _HOST_AND_PATH, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def url_path(url_col: str) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if absent."""
    return regexp_extract(empty_if_null(url_col), _HOST_AND_PATH, 2)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for paths that start with ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression parameters. The log-odds of blocking are ``bias + sum(n-gram weights) / sqrt(n_ngrams)``."""

    weights: list[float]
    bias: float


def _ngram_buckets(col_name: str, ngram_size: int, n_buckets: int) -> Column:
    # A lookahead finds the overlapping n-grams in one pass, regardless of text length.
    ngrams = regexp_extract_all(
        concat(lit("."), col_name, lit(".")), lit(f"(?s)(?=(.{{{ngram_size}}}))."), 1
    )
    return transform(
        ngrams, lambda ngram: pmod(F.hash(lit(col_name), ngram), lit(n_buckets))
    )


def _with_features(
    urls: DataFrame, passthrough_col: Column, n_buckets: int
) -> DataFrame:
    parsed = urls.select(
        passthrough_col, url_host("url").alias("host"), url_path("url").alias("path")
    )
    # Normalise all separators to a dot, so a word has the same n-grams regardless of its position.
    normalised_cols = {
        f"{part}_words": regexp_replace(lower(part), r"\p{Punct}", ".")
        for part in ("host", "path")
    }
    features = concat(
        *(
            _ngram_buckets(name, size, n_buckets)
            for name in normalised_cols
            for size in NGRAM_SIZES
        )
    )
    return parsed.withColumns(normalised_cols).withColumn("features", features)


def fit_url_model(
    labelled: DataFrame,
    n_buckets: int = 2**15,
    l2: float = 1e-4,
    max_examples: int = 50_000,
) -> UrlModel:
    """Fit the model on a DataFrame with ``url`` and boolean ``blocked`` columns.

    At most ``max_examples`` distinct rows are used, sampled by hash. Rows with a null in either column are ignored.
    If no rows remain, every URL scores 0.5.
    """
    sample = (
        labelled.select("url", "blocked")
        .dropna()
        .distinct()
        .orderBy(xxhash64("url"), "url", "blocked")
    )
    rows = (
        _with_features(sample.limit(max_examples), col("blocked"), n_buckets)
        .select("blocked", "features")
        .collect()
    )
    if not rows:
        return UrlModel([0.0] * n_buckets, 0.0)
    ngram_counts = np.array([len(row.features) for row in rows])
    row_ids = np.repeat(np.arange(len(rows)), ngram_counts)
    bucket_ids = np.array(
        [feature for row in rows for feature in row.features], dtype=np.int64
    )
    labels = np.array([row.blocked for row in rows])
    scale = 1 / np.sqrt(np.maximum(ngram_counts, 1))
    # A fitted bias would trade off against n-grams common to all examples, and misclassify URLs that lack them.
    bias = math.log((labels.sum() + 1) / ((~labels).sum() + 1))

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = (
            sigmoid(bias + scale * np.bincount(row_ids, weights[bucket_ids], len(rows)))
            - labels
        ) / len(rows)
        return (
            np.bincount(bucket_ids, (errors * scale)[row_ids], n_buckets) + l2 * weights
        )

    return UrlModel(minimise(gradient, np.zeros(n_buckets)).round(4).tolist(), bias)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = [
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted_rules
    ]
    return coalesce(*matches, lit(None).cast("array<string>"))


def classify_urls(
    urls: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.6,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score``.

    The longest matching rule takes precedence, and block rules win ties. If none matches, ``rule`` is null and the URL
    is blocked when its score exceeds ``threshold``. Unseen names score close to the base rate of blocked labels.

    A URL that is null or has no ``://`` gets an empty host and path, and is scored on the bias alone. Long URLs are
    not truncated. Rows are processed independently, so duplicates get identical results and empty input yields empty
    output. Other columns pass through unless they share a name with an output column.
    """

    def sum_weights(weights: Column) -> Column:
        return aggregate(
            "features", lit(0.0), lambda acc, bucket: acc + get(weights, bucket)
        )

    weight_sum = bind_array_literal(model.weights, "array<double>", sum_weights)
    log_odds = model.bias + weight_sum / sqrt(greatest(F.size("features"), lit(1)))
    scored = select_with_pushdown_barrier(
        _with_features(urls, pack_row(urls), len(model.weights)),
        "row",
        "host",
        "path",
        _longest_matching_rule(rules).alias("ruling"),
        (1 / (1 + exp(-log_odds))).alias("block_score"),
    )
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    classified = scored.withColumns(
        {"rule": get("ruling", 0), "verdict": coalesce(get("ruling", 1), model_verdict)}
    )
    return unpack_with_results(
        classified, "host", "path", "rule", "verdict", "block_score"
    )
