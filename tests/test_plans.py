"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from payerlake.catalog import QUERIES
from payerlake.plans import bronze
from payerlake.plans.audit import Run
from payerlake.plans.entities import CLAIMS
from payerlake.reports import queries as reports
from payerlake.sources import table
from tests.support.plans import get_query_plan
from tests.support.samples import BATCH_DATE, create_raw_df

# HotSpot interprets methods longer than this instead of compiling them.
JIT_LIMIT_BYTES = 8_000


def get_max_method_size(df) -> int:
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")))
    )


def test_partial_deduplication_runs_before_shuffle(spark, data_folder):
    plan = get_query_plan(reports.feed_to_cost_trend(spark, data_folder("made-up")))
    assert re.search(
        r"Exchange hashpartitioning\(claim_id.*\n.*WindowGroupLimit .* Partial", plan
    )


def test_enrollment_mix_prunes_unused_columns(spark, data_folder):
    plan = get_query_plan(
        reports.enrollment_mix(spark, data_folder("made-up")), "formatted"
    )
    assert not re.search("ReadSchema: .*(first_name|zip_code)", plan)


def test_monthly_cost_trend_prunes_columns_and_pushes_down_date_filter(
    spark, data_folder
):
    plan = get_query_plan(
        reports.monthly_cost_trend(spark, data_folder("made-up")), "formatted"
    )
    assert "GreaterThanOrEqual(claim_date,2022-01-01)" in plan
    assert re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1]) == [
        "patient_id",
        "claim_date",
        "claim_amount",
        "approved_amount",
    ]


def test_ranking_shuffles_only_band_aggregates_to_single_partition(spark, data_folder):
    lines = get_query_plan(
        reports.patient_cost_ranking(spark, data_folder("made-up"))
    ).splitlines()
    single_partition_inputs = [
        child for line, child in zip(lines, lines[1:]) if "SinglePartition" in line
    ]
    assert all("HashAggregate(keys=[_band" in line for line in single_partition_inputs)


def test_ranking_shuffles_members_once_after_spend_join(spark, data_folder, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    plan = get_query_plan(reports.patient_cost_ranking(spark, data_folder("made-up")))
    assert len(re.findall(r"- Exchange hashpartitioning\(.*_salt", plan)) == 1
    assert all(
        "patient_id" in join_keys
        for join_keys in re.findall(r"SortMergeJoin \[(.*?)\]", plan)
    )


def test_bronze_validation_prunes_partitions_and_stays_under_jit_limit(
    spark, warehouse
):
    bronze.append_rows(warehouse, CLAIMS, create_raw_df(spark, CLAIMS, {}), Run())
    validation = CLAIMS.contract.validate(
        bronze.read_batch(warehouse, CLAIMS, BATCH_DATE)
    )
    assert re.search(
        r"PartitionFilters: .*batch_date#\d+ = 2026-03-01",
        get_query_plan(validation.accepted(), "formatted"),
    )
    assert get_max_method_size(validation.accepted()) < JIT_LIMIT_BYTES
    assert get_max_method_size(validation.rejected()) < JIT_LIMIT_BYTES


def test_quality_gate_scans_each_feed_once(spark, data_folder):
    assert (
        get_query_plan(QUERIES["quality_gate"](spark, data_folder("made-up"))).count(
            "FileScan"
        )
        == 3
    )
