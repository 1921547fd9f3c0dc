"""Logistic regression on a ``features`` array of doubles and a binary (0 or 1) ``label``.

A fitted model is just its coefficients, saved as a single JSON file. Scoring uses native column
expressions, which benefit from Spark code generation and also work on streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tastelab.functions.labels import binarize
from tastelab.functions.numbers import build_sum_sql
from tastelab.storage import read_json, write_json

# Binary logistic regression hyperparameters used in the study.
ITERATIONS = 20
L2_PENALTY = 0.3


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression model with weights on the original feature scale.

    A model fitted on empty data has no weights and produces null scores. ``features`` lists the
    column name for each weight, for saved models that need them.
    """

    weights: Sequence[float] = ()
    intercept: float | None = None
    features: Sequence[str] = ()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**read_json(spark, path))

    def save(
        self, spark: SparkSession, path: str, features: Sequence[str] = ()
    ) -> None:
        write_json(
            spark, path, asdict(replace(self, features=features or self.features))
        )

    def coefficients(self, feature_names: Sequence[str]) -> dict[str, float | None]:
        """Return the weights keyed by feature name, plus an 'intercept' entry."""
        weights = self.weights or [None] * len(feature_names)
        return {
            **dict(zip(feature_names, weights, strict=True)),
            "intercept": self.intercept,
        }

    def margin_sql(self) -> str:
        """Return a SQL expression for the log odds of label 1."""
        if self.intercept is None:
            return "double(NULL)"
        terms = [
            f"features[{i}] * double('{weight!r}')"
            for i, weight in enumerate(self.weights)
        ]
        return build_sum_sql([f"double('{self.intercept!r}')", *terms])

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` (probability of label 1) and ``prediction``; null if any feature is null."""
        scored = df.withColumn("score", expr(f"1 / (1 + exp(-{self.margin_sql()}))"))
        return scored.withColumn("prediction", binarize(col("score"), 0.5))


def fit_logistic(
    examples: DataFrame, iterations: int = ITERATIONS, penalty: float = L2_PENALTY
) -> LogisticModel:
    """Fit a model with an L2 ``penalty`` on standardised feature weights, excluding the intercept."""
    if examples.isEmpty():
        return LogisticModel()
    training_df = examples.select(
        array_to_vector(col("features")).alias("features"), "label"
    )
    estimator = LogisticRegression(
        maxIter=iterations, regParam=penalty, family="binomial"
    )
    model = estimator.fit(training_df)
    return LogisticModel(model.coefficients.toArray().tolist(), model.intercept)
