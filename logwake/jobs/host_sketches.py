"""Daily HyperLogLog sketches for estimating unique hosts over any date range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hll_union_agg

from logwake.operators import estimates
from logwake.operators.ingest import prepare_requests
from logwake.sources.store import Store, Table

SKETCHES = Table("host_sketches", "date date, sketch binary")


def add_lines(lines: DataFrame, folder: str) -> None:
    """Merge archive or feed lines into the sketches. Reprocessing a line has no effect."""
    store = Store(lines.sparkSession, folder)
    all_sketches = store.read(SKETCHES).unionByName(
        estimates.daily_host_sketches(prepare_requests(lines))
    )
    store.replace(
        SKETCHES,
        all_sketches.groupBy("date").agg(hll_union_agg("sketch").alias("sketch")),
    )
    store.commit()


def read_unique_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly, monthly and overall unique hosts without scanning the logs."""
    return estimates.approx_unique_hosts(Store(spark, folder).read(SKETCHES))
