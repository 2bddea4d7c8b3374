"""Queries that fit a model. Those with a held-out test set also report evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from logwake.models import (
    forecast,
    outliers,
    recommendations,
    returning,
    robots,
    segments,
    templates,
)
from logwake.plans.inputs import load_requests
from logwake.sources.metrics import report_metrics
from logwake.sources.scratch import checkpoint
from logwake.sources.tables import read_table


def robot_host_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a robot classifier on labelled hosts and score every host."""
    labels = read_table(spark, data_dir, "host_labels")
    predictions = robots.classify_robots(load_requests(spark, data_dir), labels)
    report_metrics(
        spark, "robot_host_classifier", robots.evaluate_on_test_set(predictions)
    )
    return predictions


def host_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts into five behavioural segments."""
    return segments.host_segments(load_requests(spark, data_dir))


def unusual_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hosts by anomaly score."""
    return outliers.unusual_hosts(load_requests(spark, data_dir))


def page_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen pages per host, holding out the last seven dates for evaluation."""
    train_df, test_df = recommendations.split_views(load_requests(spark, data_dir))
    recommended_pages = checkpoint(recommendations.recommend_pages(train_df))
    hit_metrics = recommendations.recommendation_hits(recommended_pages, test_df)
    report_metrics(spark, "page_recommendations", hit_metrics)
    return recommended_pages


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast hourly requests per server for the held-out final week."""
    predictions = checkpoint(
        forecast.hourly_traffic_forecast(load_requests(spark, data_dir, "server"))
    )
    report_metrics(
        spark, "hourly_traffic_forecast", forecast.forecast_error(predictions)
    )
    return predictions


def returning_host_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each known host's probability of returning in the held-out final week."""
    predictions = checkpoint(
        returning.returning_host_model(load_requests(spark, data_dir))
    )
    report_metrics(
        spark, "returning_host_model", returning.evaluate_predictions(predictions)
    )
    return predictions


def path_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer templates from request paths and aggregate traffic and 404s per template."""
    return templates.path_templates(load_requests(spark, data_dir))
