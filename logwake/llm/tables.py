"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from logwake.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text`` and any metadata columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id``, and 0/1 ``quality`` and ``toxic``."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items to exclude from the training data: ``item_id`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))
