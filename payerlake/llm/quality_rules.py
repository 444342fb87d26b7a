"""Rule-based quality filter: count heuristics for degenerate text, and a likelihood ratio against trusted text.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023): n-grams are
hashed into buckets, and one multinomial over the buckets is fitted to trusted text and another to the raw corpus.
Here it is length-normalised and compared with a threshold, so filtering is deterministic. The features are unigrams,
bigrams and two-character word suffixes, which distinguish words with trailing symbols from words that are just rare.

All row-level logic uses SQL expressions. The corpus is scanned twice, and only bucket counts are shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    shiftleft,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from payerlake.functions.columns import select_with_pushdown_barrier
from payerlake.llm.frames import (
    WORD_PATTERN,
    pack_row,
    empty_if_null,
    bind_array_literal,
    unpack_with_results,
    with_trusted_flag,
    split_words,
)

# Weights are fixed-point integers (thousandths of a nat), so per-document sums are exact.
UNITS_PER_NAT = 1000

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityLimits:
    """Rule thresholds. ``min_log_ratio`` is in nats per n-gram; text resembling trusted text scores about 0 or more."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.5


def _combine_ngram_hashes(
    heads: Column, head_size: int, tails: Column, tail_size: int
) -> Column:
    """Combine adjacent n-gram hashes into hashes of all n-grams of length ``head_size + tail_size``."""
    count = greatest(F.size(tails) - head_size, lit(0))
    return zip_with(
        F.slice(heads, 1, count),
        F.slice(tails, head_size + 1, count),
        lambda head, tail: shiftleft(head, tail_size).bitwiseXOR(tail),
    )


def _with_ngrams(df: DataFrame, size: int) -> DataFrame:
    """Add ``grams_<size>``, the 64-bit n-gram hashes of ``words``, built recursively from shorter n-grams."""
    if f"grams_{size}" in df.columns:
        return df
    if size == 1:
        return df.withColumn("grams_1", transform("words", lambda word: xxhash64(word)))
    head_size, tail_size = size // 2, size - size // 2
    hashes = _combine_ngram_hashes(
        col(f"grams_{head_size}"), head_size, col(f"grams_{tail_size}"), tail_size
    )
    return _with_ngrams(_with_ngrams(df, head_size), tail_size).withColumn(
        f"grams_{size}", hashes
    )


def _features() -> Column:
    suffix_hashes = transform(
        "words", lambda word: xxhash64(substring(word, -2, 2), lit(0))
    )
    return concat("grams_1", "grams_2", suffix_hashes)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, value: acc + value)


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    n_buckets: int = 2**15,
    smoothing: float = 2.0,
) -> list[int]:
    """Return log(p_trusted / p_raw) for each bucket, scaled by `UNITS_PER_NAT` and fitted on every n-gram in ``docs``.

    The target distribution comes from documents whose ``doc_id`` is in ``trusted_ids``. Raw counts are scaled to the
    target total before ``smoothing`` is added to both, so sparse buckets get a weight near 0. If there is no trusted
    text, all weights are 0.
    """
    flagged = with_trusted_flag(docs.select("doc_id", "text"), trusted_ids)
    counts = (
        _with_ngrams(flagged.select("trusted", split_words("text").alias("words")), 2)
        .select("trusted", explode(_features()).alias("hash"))
        .groupBy(pmod("hash", lit(n_buckets)).alias("bucket"))
        .agg(F.count("*").alias("raw"), count_if("trusted").alias("target"))
        .collect()
    )
    scale = sum(row.target for row in counts) / max(sum(row.raw for row in counts), 1)
    weights = [0] * n_buckets
    for bucket, raw, target in counts:
        weights[bucket] = round(
            UNITS_PER_NAT * math.log((target + smoothing) / (raw * scale + smoothing))
        )
    return weights


def _mean_log_ratio(log_ratios: list[int]) -> Column:
    def sum_weights(weights: Column) -> Column:
        return aggregate(
            _features(),
            lit(0).cast("long"),
            lambda acc, ngram: acc
            + get(weights, pmod(ngram, lit(len(log_ratios))).cast("int")),
        )

    total = bind_array_literal(log_ratios, "array<bigint>", sum_weights)
    return (
        total
        / UNITS_PER_NAT
        / greatest(2 * F.size("grams_1") + F.size("grams_2"), lit(1))
    )


def _sort_windows_if_duplicated(windows: Column) -> Column:
    indexed = transform(
        windows, lambda window, i: struct(window.alias("hash"), i.alias("start"))
    )
    return when(F.size(array_distinct(windows)) < F.size(windows), sort_array(indexed))


def _repeated_starts(sorted_windows: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        return (window.hash == get(sorted_windows, i - 1).hash) | (
            window.hash == get(sorted_windows, i + 1).hash
        )

    return sort_array(
        transform(F.filter(sorted_windows, is_duplicate), lambda window: window.start)
    )


def _count_covered_words(starts: Column, window_size: int) -> Column:
    increments = transform(
        starts, lambda start, i: least(lit(window_size), start - get(starts, i - 1))
    )
    return coalesce(_array_sum(increments), lit(0))


def evaluate_quality_rules(
    docs: DataFrame, log_ratios: list[int], limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Add ``text`` statistics, ``log_ratio`` and pass/fail flags to every row.

    - ``n_words``, ``word_chars``: number of words and their total length in code points.
    - ``n_symbols``: number of characters from the set ``#*$%&|<>``.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by windows that occur more than once.
    - ``base_failed``: true if the text has too few words or too many repeated words.
    - ``kept``: true if ``base_failed`` is false and ``log_ratio`` meets the minimum.

    Null or empty texts get zero counts and a zero ratio, and fail. Texts are never truncated and are processed in
    O(n log n) time. Rows are evaluated independently, so duplicate rows get identical results. A value equal to a
    limit passes. Other columns, including null ones, are preserved unless their names collide with an output column.
    """
    words = col("words")
    lines = col("lines")
    text = empty_if_null("text")
    tokenized = docs.select(
        pack_row(docs),
        split_words("text").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit("[#*$%&|<>]")).alias("n_symbols"),
    )
    metrics = (
        _with_ngrams(_with_ngrams(tokenized, 2), limits.repeat_window)
        .select(
            "row",
            "n_symbols",
            F.size(words).alias("n_words"),
            length(concat_ws("", words)).alias("word_chars"),
            (F.size(lines) - F.size(array_distinct(lines))).alias("n_dup_lines"),
            _mean_log_ratio(log_ratios).alias("log_ratio"),
            _sort_windows_if_duplicated(col(f"grams_{limits.repeat_window}")).alias(
                "windows"
            ),
        )
        .withColumn("starts", _repeated_starts(col("windows")))
        .withColumn(
            "n_repeat_words", _count_covered_words(col("starts"), limits.repeat_window)
        )
    )
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * col(
        "n_words"
    )
    evaluated = (
        select_with_pushdown_barrier(
            metrics,
            "row",
            "log_ratio",
            *(col(name).cast("long").alias(name) for name in COUNT_COLUMNS),
        )
        .withColumn("base_failed", (col("n_words") < limits.min_words) | is_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("log_ratio") >= limits.min_log_ratio)
        )
    )
    return unpack_with_results(
        evaluated, *COUNT_COLUMNS, "base_failed", "kept", "log_ratio"
    )


def filter_by_quality_rules(
    docs: DataFrame, trusted_ids: DataFrame, limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Fit log ratios on ``docs`` and return the rows that pass `evaluate_quality_rules`, unchanged."""
    packed = docs.select(pack_row(docs).alias("document"), "text")
    return (
        evaluate_quality_rules(packed, fit_log_ratios(docs, trusted_ids), limits)
        .filter("kept")
        .select("document.*")
    )
