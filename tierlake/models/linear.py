"""Training and persistence of MLlib linear models with categorical and numeric features."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit

from tierlake.sources.folders import StorageFolder
from tierlake.tables.lake import Lake

# L2 regularisation strength, expressed as an equivalent number of rows.
REGULARISATION_ROWS = 2.0
# Effective row weight in logistic regression with a rare outcome, relative to least squares.
_LOGISTIC_ROW_WEIGHT = 0.05
# Residual at which a row's weight is halved, for each reweighting iteration.
RESIDUAL_SCALES = (0.5, 0.2)


def with_features(
    df: DataFrame, traits: list[Column], numbers: list[Column]
) -> DataFrame:
    """Add the categorical (``traits``) and numeric (``numbers``) features that the models read."""
    numeric_features = {
        f"number_{index}": feature for index, feature in enumerate(numbers)
    }
    return df.withColumns({"traits": array(*traits), **numeric_features})


def fit_robust_regression(examples: DataFrame) -> PipelineModel:
    """Fit ``label`` using iteratively reweighted least squares to downweight outliers.

    Each fit takes one pass for up to a few thousand categorical values; beyond that, Spark uses
    an iterative solver.
    """
    with _encode_examples(examples, neutral_labels=[0.0]) as (
        encoder,
        encoded,
        reg_param,
    ):
        estimator = LinearRegression(
            weightCol="weight", regParam=reg_param, standardization=False
        )
        model = estimator.fit(encoded)
        for scale in RESIDUAL_SCALES:
            scaled_residual = (col("label") - col("prediction")) / scale
            reweighted = model.transform(encoded).withColumn(
                "weight", col("weight") / (1 + scaled_residual * scaled_residual)
            )
            model = estimator.fit(reweighted.drop("prediction"))
        return PipelineModel([*encoder.stages, model])


def fit_classifier(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on a binary ``label`` (0 or 1)."""
    with _encode_examples(examples, neutral_labels=[0.0, 1.0]) as (
        encoder,
        encoded,
        reg_param,
    ):
        penalty = reg_param * _LOGISTIC_ROW_WEIGHT
        estimator = LogisticRegression(
            weightCol="weight", regParam=penalty, standardization=False, tol=1e-4
        )
        return PipelineModel([*encoder.stages, estimator.fit(encoded)])


@contextmanager
def _encode_examples(
    examples: DataFrame, neutral_labels: list[float]
) -> Iterator[tuple[PipelineModel, DataFrame, float]]:
    """Yield a fitted encoder, the cached encoded examples and a ``regParam`` scaled by row count.

    A weak prior (the neutral labels with all-zero features) keeps the fit well-defined when the
    training set is empty or has only one class.
    """
    numeric_cols = [name for name in examples.columns if name.startswith("number_")]
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        array().cast("array<string>"),
        *(lit(0.0) for _ in numeric_cols),
        explode(lit(neutral_labels)),
        lit(0.001),
    )
    weighted = examples.select(
        "traits", *numeric_cols, "label", lit(1.0).alias("weight")
    ).union(prior)
    # Every category gets a coefficient; regularisation keeps those of rare categories small.
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="trait_vector", vocabSize=2**31 - 1
    )
    assembler = VectorAssembler(
        inputCols=["trait_vector", *numeric_cols], outputCol="features"
    )
    encoder = Pipeline(stages=[vectorizer, assembler]).fit(weighted)
    encoded = (
        encoder.transform(weighted).select("features", "label", "weight").persist()
    )
    try:
        yield encoder, encoded, REGULARISATION_ROWS / encoded.count()
    finally:
        encoded.unpersist()


def save_model(lake: Lake, name: str, model: PipelineModel) -> None:
    """Save a timestamped model version under ``models/<name>``, retaining earlier versions."""
    model_dir = StorageFolder(lake.spark, f"{lake.data_dir}/models/{name}")
    with model_dir.temporary("_draft") as staging_dir:
        model.save(model_dir / f"{staging_dir}/model")
        model_dir.claim(staging_dir, f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}")


def load_model(lake: Lake, name: str) -> PipelineModel:
    """Load the latest saved version of a model."""
    model_dir = StorageFolder(lake.spark, f"{lake.data_dir}/models/{name}")
    versions = model_dir.children()
    if not versions:
        raise FileNotFoundError(f"There is no model in {model_dir.path}")
    return PipelineModel.load(model_dir / f"{versions[-1]}/model")
