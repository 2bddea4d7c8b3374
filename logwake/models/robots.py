"""Classify hosts as robots or humans, training on manually labelled hosts."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, lit, struct, when

from logwake.models.features import behaviour_features, host_activity
from logwake.sources.scratch import checkpoint

UNDECIDED = 0.5


def latest_labels(host_labels: DataFrame) -> DataFrame:
    """Return each host's latest non-null ``label`` and that review's ``held_out`` flag."""
    review = struct("review_id", col("is_robot").alias("label"), "held_out")
    return (
        host_labels.dropna(subset="is_robot")
        .groupBy("host")
        .agg(F.max(review).alias("latest"))
        .select("host", "latest.label", "latest.held_out")
    )


def build_host_examples(requests: DataFrame, host_labels: DataFrame) -> DataFrame:
    """Build each host's ``features``, ``label`` and ``split`` ('train', 'test' or 'unlabelled')."""
    held_out = col("held_out")
    split = when(held_out, "test").when(~held_out, "train").otherwise("unlabelled")
    features = array_to_vector(array(*behaviour_features().values()))
    return (
        host_activity(requests)
        .join(latest_labels(host_labels), "host", "left")
        .select("host", split.alias("split"), "label", features.alias("features"))
    )


def train(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a model on the training split, or return None if it does not contain both classes."""
    training = examples.filter("split = 'train'").select(
        "features", col("label").cast("double")
    )
    if training.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(regParam=0.01, maxIter=50, tol=1e-5).fit(training)


def score(examples: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Assign every host a ``robot_score`` from 0 to 1, defaulting to 0.5 without a model."""
    if model is None:
        scored = examples.withColumn("robot_score", lit(UNDECIDED))
    else:
        robot_probability = vector_to_array(col("probability"))[1]
        scored = model.transform(examples).withColumn("robot_score", robot_probability)
    predicted = col("robot_score") >= UNDECIDED
    return scored.select(
        "host", "split", "label", "robot_score", predicted.alias("predicted")
    )


def classify_robots(requests: DataFrame, host_labels: DataFrame) -> DataFrame:
    """Train on the labelled hosts that are not held out, and score all hosts."""
    examples = checkpoint(build_host_examples(requests, host_labels))
    return score(examples, train(examples))


def evaluate_on_test_set(scored: DataFrame) -> dict[str, float | None]:
    """Return the class counts, accuracy and ROC AUC of ``classify_robots`` on the test split."""
    test = scored.filter("split = 'test'")
    summary = test.agg(
        count_if("label").alias("robots"),
        count_if(~col("label")).alias("people"),
        avg((col("label") == col("predicted")).cast("int")).alias("accuracy"),
    ).first()
    auc = None
    if summary.robots and summary.people:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="robot_score")
        auc = evaluator.evaluate(test.withColumn("label", col("label").cast("double")))
    return {**summary.asDict(), "area_under_roc": auc}
