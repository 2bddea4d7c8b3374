"""Tests that community detection runs on the executors."""

from itertools import permutations

from logwake.operators import navigation
from logwake.sources.scratch import materialize
from tests.writes import parquet_writes


def test_page_communities_avoids_broadcasting_page_tables(spark):
    pairs = [
        (f"/{site}/{a}", f"/{site}/{b}")
        for site in "xy"
        for a, b in permutations("123", 2)
    ]
    links = spark.createDataFrame(pairs, "source string, target string")
    links = materialize(links.selectExpr("*", "1L AS weight"))
    with parquet_writes() as plans:
        pages = materialize(navigation.page_communities(links))
    assert {(row.page[:2], row.community) for row in pages.collect()} == {
        ("/x", "/x/1"),
        ("/y", "/y/1"),
    }
    assert not any("Broadcast" in plan for plan in plans.values())
    assert not any("hashpartitioning(offer" in plan for plan in plans.values())
