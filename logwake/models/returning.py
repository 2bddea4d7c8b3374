"""Predict the probability that each known host returns within a week."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_from_unix_date,
    date_sub,
    datediff,
    lit,
    ln,
    log1p,
    unix_date,
    var_pop,
    when,
)

from logwake.functions import measures, outcomes
from logwake.operators.daily import with_request_date
from logwake.sources.scratch import checkpoint, materialize

WEEK_DAYS = 7
# Half-lives, in days, of the exponentially decayed activity features.
HALF_LIVES = (3, 14, 60)


def daily_host_activity(requests: DataFrame) -> DataFrame:
    """Aggregate activity metrics per host and active date."""
    return (
        with_request_date(requests, "host")
        .groupBy("host", "date")
        .agg(
            measures.requests(),
            measures.not_found(),
            count_if(outcomes.is_page_view()).alias("page_views"),
            F.max("time").alias("last_seen"),
        )
    )


def build_examples(daily_activity: DataFrame, start: Column) -> DataFrame:
    """Build ``features`` for hosts seen before ``start``, and a ``returned`` label for that week."""
    age = datediff(start, "date")

    def sum_history(value: Column) -> Column:
        return F.sum(when(age > 0, value))

    active_days = sum_history(lit(1))
    request_count = sum_history(col("requests"))
    features = [
        ln(active_days),
        1 / active_days,
        ln(F.min(when(age > 0, age))),
        ln(F.max(age)),
        ln(request_count / active_days),
        sum_history(col("not_found")) / request_count,
        sum_history(col("page_views")) / request_count,
        *(log1p(sum_history(F.pow(0.5, age / half_life))) for half_life in HALF_LIVES),
    ]
    return (
        daily_activity.filter(age > -WEEK_DAYS)
        .groupBy("host")
        .agg(
            F.max(when(age > 0, col("last_seen"))).alias("last_seen"),
            bool_or(age <= 0).alias("returned"),
            array(*features).alias("features"),
        )
        .dropna(subset="last_seen")
        .withColumn("features", array_to_vector(col("features")))
    )


def returning_host_model(requests: DataFrame) -> DataFrame:
    """Predict each known host's ``probability`` of returning on the log's last seven dates.

    The result includes the true ``returned`` label. Training uses labels from the preceding week
    and features from all history before that week. If the training set does not contain both
    classes, every host gets the Laplace-smoothed return rate.
    """
    daily_activity = materialize(daily_host_activity(requests))
    last_day = daily_activity.agg(F.max(unix_date("date"))).first()[0] or 0
    test_start = date_from_unix_date(lit(last_day + 1 - WEEK_DAYS))
    training = checkpoint(
        build_examples(daily_activity, date_sub(test_start, WEEK_DAYS))
    )
    hosts = build_examples(daily_activity, test_start)
    n_examples, n_returned = training.agg(count("*"), count_if("returned")).first()
    if 0 < n_returned < n_examples:
        estimator = LogisticRegression(regParam=1 / n_examples, maxIter=40, tol=1e-5)
        model = estimator.fit(
            training.withColumn("label", col("returned").cast("double"))
        )
        hosts = model.transform(hosts)
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = lit((n_returned + 1) / (n_examples + 2))
    return hosts.select(
        "host", "last_seen", "returned", probability.alias("probability")
    )


def evaluate_predictions(scored: DataFrame) -> dict[str, float | None]:
    """Return the ROC AUC and the mean squared errors of the model and of a base-rate baseline."""
    predictions = scored.select(
        "probability", col("returned").cast("double").alias("label")
    )
    errors = predictions.agg(
        avg((col("probability") - col("label")) ** 2).alias("squared_error"),
        var_pop("label").alias("baseline_squared_error"),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(predictions) if errors.baseline_squared_error else None
    return {**errors.asDict(), "area_under_roc": auc}
