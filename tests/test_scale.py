"""Test query plan scalability: skew handling, scan pruning and the absence of cross joins."""

import re

import pytest
from pyspark.sql import functions as F

from dealtrail.functions.joins import skew_join
from dealtrail.functions.running import asof_join_forward
from dealtrail.operators import features
from dealtrail.operators.lookback import roll_up_touches, deal_windows
from dealtrail.operators.touches import sequence_touches, build_web_touches
from dealtrail.plans.models import Models
from tests.rows import configured

NUM_ROWS = 300_000

# Lower the thresholds so Spark plans this small dataset as it would a terabyte-scale one.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@pytest.fixture
def hot_touches(spark):
    """Yield a year of skewed touchpoints, with a third belonging to one person and account."""
    with configured(spark, LARGE_SCALE_CONF):
        yield spark.range(NUM_ROWS, numPartitions=16).selectExpr(
            "CAST(if(id % 3 = 0, 0, id DIV 10) AS string) AS person_id",
            "person_id AS account_id",
            "md5(CAST(id AS string)) AS touchpoint_key",
            "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id * 100) AS touchpoint_at",
        )


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    row_counts = [count for _, count, _ in partition_stats_df.collect()]
    return max(row_counts) / sum(row_counts)


def get_physical_plan(df) -> str:
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(hot_touches):
    counts_df = hot_touches.groupBy("person_id").count()
    assert max_partition_share(hot_touches.join(counts_df, "person_id", "left")) > 0.33
    assert max_partition_share(skew_join(hot_touches, counts_df, "person_id")) < 0.1
    assert (
        max_partition_share(skew_join(hot_touches, counts_df, "person_id", "inner"))
        < 0.1
    )
    rare_keys_df = counts_df.filter("count < 7")
    assert (
        max_partition_share(
            skew_join(hot_touches, rare_keys_df, "person_id", "left_anti")
        )
        < 0.1
    )


def test_sequence_touches_distributes_hot_key_across_partitions(hot_touches):
    sequenced_df = sequence_touches(hot_touches)
    assert max_partition_share(sequenced_df) < 0.1
    seq_nums_df = sequenced_df.filter("person_id = '0'").select("touchpoint_sequence")
    assert (
        seq_nums_df.distinct().count()
        == seq_nums_df.count()
        == seq_nums_df.groupBy().max().first()[0]
    )


@pytest.mark.parametrize("hot_key", ["'0'", "NULL"])
def test_hot_key_with_identical_timestamps_does_not_skew_partitions(
    spark, hot_touches, hot_key
):
    bulk_email_df = hot_touches.selectExpr(
        f"if(person_id = '0', {hot_key}, person_id) AS person_id",
        "touchpoint_key",
        "if(person_id = '0', TIMESTAMP_NTZ '2024-03-01', touchpoint_at) AS touchpoint_at",
    )
    sequenced_df = sequence_touches(bulk_email_df)
    expected_expr = "row_number() OVER (PARTITION BY person_id ORDER BY touchpoint_at, touchpoint_key)"
    assert max_partition_share(sequenced_df) < 0.1
    assert sequenced_df.selectExpr(
        f"touchpoint_sequence = {expected_expr}"
    ).distinct().collect() == [(True,)]

    calls_df = spark.range(1, 13).selectExpr(
        f"string({hot_key}) AS person_id",
        "make_timestamp_ntz(2024, id, 1, 0, 0, 0) AS at",
        "id",
    )
    joined_df = asof_join_forward(
        bulk_email_df, calls_df, "person_id", "touchpoint_at", "at", "call"
    )
    assert max_partition_share(joined_df) < 0.1
    expected = (
        [(4, bulk_email_df.filter("person_id = '0'").count())]
        if hot_key != "NULL"
        else []
    )
    assert (
        joined_df.dropna(subset="call").groupBy("call.id").count().collect() == expected
    )


def test_roll_up_touches_counts_five_billion_pairs_without_join_explosion(
    spark, hot_touches
):
    deals_df = spark.range(100_000).selectExpr(
        "id AS opportunity_id",
        "CAST(id DIV 100000 AS string) AS account_id",
        "TIMESTAMP_NTZ '2024-07-01' + make_dt_interval(0, 0, 0, id * 97) AS created_at",
        *(
            f"1 AS {col}"
            for col in ("deal_amount", "opportunity_stage", "is_won", "is_closed")
        ),
    )
    rollup_df = roll_up_touches(hot_touches, deal_windows(deals_df))
    touches_per_window = 180 * 24 * 12
    assert rollup_df.groupBy("touch_count").count().collect() == [
        (touches_per_window, 100_000)
    ]


def test_main_plans_avoid_nested_loops_python_udfs_and_single_partitions(
    spark, small_tables
):
    models = Models.from_parquet(spark, small_tables)
    derived_dfs = [
        build_web_touches(models.events, models.identity, models.campaigns),
        features.get_feature_dates(models.touches, models.persons, models.calendar),
        models.sessions,
        models.credit,
        models.person_features,
        models.account_signals,
        models.campaign_roi,
        models.person_journey,
    ]
    for df in derived_dfs:
        assert not re.search(
            "Cartesian|NestedLoop|Python|SinglePartition", get_physical_plan(df)
        )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_tables):
    plan = get_physical_plan(Models.from_parquet(spark, small_tables).identity)
    assert (
        "struct<event_timestamp:timestamp_ntz,user_pseudo_id:string,user_id:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
    assert "Not(EqualTo(is_deleted,true))" in plan


def test_sessionization_uses_one_shuffle(spark, small_tables):
    assert (
        get_physical_plan(Models.from_parquet(spark, small_tables).sessions).count(
            "Exchange"
        )
        == 1
    )
