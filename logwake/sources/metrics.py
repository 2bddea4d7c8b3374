"""A small table of metrics reported by jobs, such as model quality."""

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    current_timestamp,
    explode,
    lit,
    map_from_arrays,
)

from logwake.sources.folders import Folder
from logwake.sources.scratch import get_scratch_root

METRICS_SETTING = "spark.logwake.metrics.dir"
SCHEMA = "job string, reported_at timestamp, metric string, value double"

log = logging.getLogger(__name__)


def report_metrics(
    spark: SparkSession, job: str, metrics: Mapping[str, float | None]
) -> None:
    """Log the metrics of a job run and append them to the metrics table."""
    log.info("%s: %s", job, metrics)
    values = array(*(lit(value).cast("double") for value in metrics.values()))
    metrics_df = spark.range(0, 1, 1, 1).select(
        lit(job).alias("job"),
        current_timestamp().alias("reported_at"),
        explode(map_from_arrays(lit(list(metrics)), values)).alias("metric", "value"),
    )
    # Write each run to its own directory so that jobs can report concurrently.
    metrics_df.write.parquet(f"{_folder(spark)}/{job}-{uuid.uuid4().hex}")


def read_metrics(spark: SparkSession) -> DataFrame:
    """Read all reported metrics."""
    paths = [_folder(spark)] if Folder(spark, _folder(spark)).names() else []
    return spark.read.schema(SCHEMA).parquet(*paths, recursiveFileLookup=True)


def _folder(spark: SparkSession) -> str:
    return (
        spark.conf.get(METRICS_SETTING, None)
        or f"{get_scratch_root(spark).rstrip('/')}/metrics"
    )
