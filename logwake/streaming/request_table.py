"""Parse the feed into a Parquet table of requests, partitioned by date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from logwake.operators.ingest import REQUEST_SCHEMA, deduplicate_feed, prepare_requests
from logwake.sources import sinks

SCHEMA = f"line_id bigint, server string, {REQUEST_SCHEMA}, date date"


def start(feed: DataFrame, folder: str, every: str | None = None) -> StreamingQuery:
    """Append each line's request exactly once. Malformed lines are kept in the null date partition."""
    requests = prepare_requests(
        deduplicate_feed(feed).select("line_id", "server", "value")
    )
    writer = (
        requests.withColumn("date", col("time").cast("date"))
        .writeStream.format("parquet")
        .partitionBy("date")
        .option("path", f"{folder}/requests")
    )
    return sinks.start(feed.sparkSession, writer, folder, every)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests from all committed batches. Filtering on ``date`` enables partition pruning."""
    return spark.read.schema(SCHEMA).parquet(f"{folder}/requests")
