"""Tests that physical plans avoid redundant scans, global sorts and other scaling bottlenecks."""

import pytest
from pyspark.sql.functions import least, lit

from logwake.functions import clf
from logwake.operators import navigation, visits
from logwake.plans.catalog import all_queries
from logwake.primitives.joins import skew_join
from logwake.sources.scratch import materialize

QUERIES = all_queries()
TOP_K_QUERIES = [
    "top_paths",
    "top_non_200_paths",
    "path_popularity_curve",
    "top_not_found_paths",
    "top_not_found_hosts",
    "top_not_found_days",
]
TIME_BASED_REPORTS = [
    "daily_traffic_report",
    "not_found_report",
    "traffic_by_date",
    "traffic_cube",
    "active_hosts_by_date",
    "weekly_host_retention",
    "visits",
    "peak_concurrent_visits",
    "broken_link_sources",
    "not_found_spikes",
    "path_outages",
    "hourly_server_health",
    "server_silences",
    "host_burst_rates",
    "polling_hosts",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize("name", TIME_BASED_REPORTS)
def test_report_scans_and_parses_timestamps_once_in_jvm(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert plan.count(clf.TIMESTAMP) == 1
    for slow_op in (
        "Python",
        "Pandas",
        "Cartesian",
        "NestedLoop",
        "Exchange SinglePartition",
    ):
        assert slow_op not in plan


@pytest.mark.parametrize("name", TOP_K_QUERIES)
def test_top_k_query_avoids_global_sort(spark, sample_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_not_found_report_applies_window_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert "row_number(), 32, Partial" in plan_of(
        QUERIES["not_found_report"](spark, sample_dir)
    )


def test_unused_fields_are_neither_read_nor_parsed(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["host_counts"](spark, sample_dir))
    assert (
        plan.count("regexp_extract") == 1 and "ReadSchema: struct<value:string>" in plan
    )


@pytest.mark.parametrize(
    "report",
    [
        navigation.page_engagement,
        navigation.page_transitions,
        navigation.top_page_routes,
        navigation.related_pages,
        navigation.frequent_page_sets,
        navigation.page_rank,
        navigation.click_depth,
        visits.download_funnel,
    ],
)
def test_log_is_scanned_once_with_long_visit(spark, report):
    n_requests = visits.LONG_VISIT_REQUESTS + 10_000
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    requests = spark.range(0, n_requests, 1, 2).selectExpr(
        "id AS line_id",
        "if(id < 600, string(id DIV 100), 'proxy') AS host",
        "if(id % 20 = 0, array('/', '/a/', '/b/')[id % 3], '/logo.png') AS path",
        "200 AS status",
        "TIMESTAMP_NTZ '2024-03-04' + make_dt_interval(0, 0, 0, id) AS time",
    )
    assert report(requests.mapInArrow(count_rows, requests.schema)).collect()
    assert rows_read.value == n_requests


def test_skew_join_splits_hot_key_before_group_by_on_same_key(
    spark, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = spark.range(0, 50_000, 1, 4).withColumn("key", least("id", lit(50)))
    lookup_df = materialize(spark.range(100).toDF("key"))
    totals = skew_join(skewed_df, lookup_df, "key").groupBy("key").sum("id")
    assert len(totals.collect()) == 51
    assert "skew=true" in plan_of(totals)
