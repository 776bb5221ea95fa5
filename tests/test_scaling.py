"""Test physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest
from pyspark.sql import functions as F

from playcurve.operators import integrity
from playcurve.operators.balance import (
    lookup_join,
    prefilter_by_ids,
    ensure_min_parallelism,
)
from playcurve.plans import extraction, games, retention, staging, warehouse
from playcurve.schemas import PLAYER_METRICS, Table
from playcurve.sources.store import Store
from playcurve.sources.upsert import UpsertTable
from tests.support import (
    assert_same_rows,
    physical_plan,
    settings,
    write_tables,
    written_plans,
)


@pytest.fixture
def large(spark):
    """Disable automatic broadcast joins to simulate planning for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield spark


def test_lifecycle_chart_scans_facts_once_with_column_pruning(large, five_apps):
    plan = physical_plan(retention.lifecycle_chart(large, five_apps))
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert sorted(re.sub(r":\w+", "", schema) for schema in read_schemas) == [
        "appid,genre_id",
        "load_seq,appid,month,avg_players",
        "load_seq,appid,release_date",
        "load_seq,genre_id,description",
    ]
    assert re.search(
        r"HashAggregate\(keys=\[appid#\w+, month#\w+\], .*partial_max_by", plan
    )
    assert "count(distinct" not in plan


def test_bodies_are_parsed_once_with_source_filter_pushdown(large, five_apps):
    plan = physical_plan(extraction.app_reviews_extract(large, five_apps))
    assert plan.count("from_json(") == 1
    assert "EqualTo(source,reviews)" in plan
    assert (
        physical_plan(extraction.player_history_extract(large, five_apps)).count(
            "(body#"
        )
        == 1
    )


@pytest.mark.parametrize("job", [games.genre_monthly_leaders, games.scatter_sample])
def test_rank_limits_apply_before_the_shuffle(large, five_apps, job):
    assert re.search(
        r"WindowGroupLimit .*, Partial", physical_plan(job(large, five_apps))
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(large, how):
    skewed_df = large.range(600).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 50), 7) AS key", "id"
    )
    lookup_df = large.range(0, 80, 2).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        lookup_join(skewed_df, lookup_df, ["key"], "id", how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_skewed_key_across_partitions(large):
    skewed_df = large.range(40_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    lookup_df = large.range(40_000).selectExpr("id AS key")
    with settings(large, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes_df = (
            lookup_join(skewed_df, lookup_df, ["key"], "id")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 1.5 * 40_000 / 8


def test_prefilter_applies_only_when_ids_fit_broadcast_threshold(spark):
    df = spark.range(1000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "80"}):
        assert_same_rows(
            prefilter_by_ids(df, "id", spark.range(998, 1008)), [(998,), (999,)]
        )
        assert prefilter_by_ids(df, "id", spark.range(11)) is df


def test_apps_are_broadcast_only_below_threshold(spark, five_apps):
    assert "BroadcastHashJoin" in physical_plan(retention.lifecycle(spark, five_apps))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert "Broadcast" not in physical_plan(retention.lifecycle(spark, five_apps))


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert ensure_min_parallelism(partitioned_df, "id") is partitioned_df
    assert (
        ensure_min_parallelism(
            spark.range(100, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )


def test_stored_core_tables_are_checked_and_profiled_without_shuffling_facts(
    large, five_apps, tmp_path
):
    for job in (warehouse.build_core, warehouse.cascade_delete):
        job(large, five_apps, str(tmp_path))
        assert "Exchange" not in physical_plan(games.game_profile(large, str(tmp_path)))
        report_df = integrity.primary_key_report(
            Store(large, str(tmp_path)).read, [PLAYER_METRICS]
        )
        shuffle_keys = re.findall(
            r"Exchange hashpartitioning\((\w+)", physical_plan(report_df)
        )
        assert shuffle_keys == ["table_name"]


@pytest.mark.parametrize(
    "job", [warehouse.player_metrics_upsert, staging.staging_csv_append]
)
def test_input_is_scanned_once_regardless_of_run_count(spark, tmp_path, job):
    rows = [
        {"appid": 1, "month": "2020-01", "run_month": f"2025-{n:02d}"}
        for n in range(1, 13)
    ]
    data_dir = write_tables(tmp_path, app_players=rows, app_details=rows)
    with written_plans() as plans:
        job(spark, data_dir)
    assert len(plans) > 12 and sum(plan.count(data_dir) for plan in plans) == 1


def test_upsert_reads_and_compacts_only_affected_shards(spark, tmp_path):
    table = UpsertTable(
        Table("t", {"appid": "bigint", "n": "int"}, ("appid",)), 2, shards=8
    )
    store = Store(spark, str(tmp_path))
    for n, app_count in enumerate([400, 1, 1]):
        with store.commit() as commit:
            table.upsert(
                commit, spark.range(app_count).selectExpr("id AS appid", f"{n} AS n")
            )
    assert_same_rows(table.read(commit), [(app, 0 if app else 2) for app in range(400)])
    assert len(table.read_apps(commit, spark.range(1).toDF("appid")).inputFiles()) == 1
    assert (len(commit.paths("t")), len(commit.paths("t", commit=commit.id))) == (8, 1)
