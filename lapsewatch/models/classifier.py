"""Shared classifier for the three prediction models: logistic regression on hashed features.

Feature hashing bounds the model size regardless of the number of domains or payment systems, and
allows scoring of unseen categories.
"""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.stores import list_committed_versions

logger = logging.getLogger(__name__)

# Selects the 20% holdout set, which is scored but excluded from training.
HOLDOUT_CONDITION = "id % 5 = 0"

# Feature vector size. About 16 buckets per relevant category keeps hash collisions rare.
HASH_BUCKETS = 2**16

_PRIOR_VARIANCE = 0.5
_MAX_ITERATIONS = 40
_TOLERANCE = 1e-3
_MIN_PROBABILITY = 1e-6
_METRICS_SCHEMA = "test_rows bigint, test_log_loss double"


def fit(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    version_dir: str,
    hash_buckets: int = HASH_BUCKETS,
) -> PipelineModel:
    """Train on the boolean ``label_col``, save to ``version_dir``, and return the reloaded model.

    String and boolean features are categorical, and nulls are ignored. L2 regularisation (a shared
    Gaussian prior) shrinks rare categories towards the mean with little effect on frequent ones.
    One dummy example per class keeps the fit well defined for any input. Features are hashed into
    ``hash_buckets`` buckets regardless of table size.

    Identical examples are aggregated into one weighted row, so the table is scanned once and the
    optimiser only iterates over distinct combinations of features and label.
    """
    examples = train_df.groupBy(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    ).count()
    classes = train_df.sparkSession.range(2, numPartitions=1)
    dummy_examples = classes.selectExpr("CAST(id AS DOUBLE) AS label", "1L AS count")
    examples = materialize(
        examples.unionByName(dummy_examples, allowMissingColumns=True)
    )
    total_weight = examples.agg(F.sum("count")).first()[0]
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=hash_buckets
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / (_PRIOR_VARIANCE * total_weight),
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    Pipeline(stages=[hasher, regression]).fit(examples).save(f"{version_dir}/pipeline")
    # Reload because the fitted model references the SparkSession, which can break task serialisation.
    return load(version_dir)


def predict(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the positive-class probability as ``output_col``, clipped to exclude 0 and 1."""
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return model.transform(df).select(*df.columns, clipped.alias(output_col))


def report_loss(
    test_df: DataFrame, label_col: str, prob_col: str, version_dir: str
) -> None:
    """Compute the log loss of the scored ``test_df``, save it with the model, and log it."""
    loss_expr = (
        f"-avg(ln(IF({label_col}, {prob_col}, 1 - {prob_col}))) AS test_log_loss"
    )
    test_df.selectExpr("count(*) AS test_rows", loss_expr).write.json(
        f"{version_dir}/metrics"
    )
    test_rows, log_loss = read_metrics(test_df.sparkSession, version_dir).first()
    logger.info("%s: log loss %s on %d test rows", version_dir, log_loss, test_rows)


def load(version_dir: str) -> PipelineModel:
    """Load the model saved in ``version_dir``."""
    return PipelineModel.load(f"{version_dir}/pipeline")


def read_metrics(spark: SparkSession, version_dir: str) -> DataFrame:
    """Read the ``test_rows`` and ``test_log_loss`` metrics saved in ``version_dir``."""
    return spark.read.schema(_METRICS_SCHEMA).json(f"{version_dir}/metrics")


def latest_version(spark: SparkSession, model_dir: str) -> str:
    """Return the directory of the latest committed model version."""
    versions = list_committed_versions(spark, model_dir)
    if not versions:
        raise FileNotFoundError(f"no model has been trained in {model_dir}")
    return versions[-1]
