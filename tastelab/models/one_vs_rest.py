"""One-vs-rest multiclass classification with logistic regression."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get, lit

from tastelab.models.linear import LogisticModel
from tastelab.models.newton import ModelSpec, fit_together
from tastelab.storage import read_json, write_json

# The study's hyperparameters for the genre model.
ITERATIONS = 10
TOLERANCE = 1e-6


@dataclass(frozen=True)
class OneVsRestModel:
    """One logistic model per class; a class's label is its index in ``classes``."""

    classes: Sequence[str]
    models: Sequence[LogisticModel]
    features: Sequence[str] = ()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        saved = read_json(spark, path)
        return cls(
            **saved | {"models": [LogisticModel(**model) for model in saved["models"]]}
        )

    def save(
        self, spark: SparkSession, path: str, features: Sequence[str] = ()
    ) -> None:
        write_json(
            spark, path, asdict(replace(self, features=features or self.features))
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the highest-scoring label as ``prediction`` and its name as ``predicted_class``."""
        margins = ", ".join(
            model.margin_sql() for model in self.models or [LogisticModel()]
        )
        best_label = expr("int(array_position(_margins, array_max(_margins))) - 1")
        class_names = lit(list(self.classes)).cast("array<string>")
        return (
            df.withColumn("_margins", expr(f"array({margins})"))
            .withColumn("prediction", best_label)
            .withColumn("predicted_class", get(class_names, "prediction"))
            .drop("_margins")
        )


def fit_one_vs_rest(
    examples: DataFrame,
    classes: Sequence[str],
    iterations: int = ITERATIONS,
    tolerance: float = TOLERANCE,
) -> OneVsRestModel:
    """Fit an unregularised model per label, sharing passes over the training data.

    A class without examples is never predicted.
    """
    problems = [ModelSpec(label=label) for label in range(len(classes))]
    models = fit_together(
        examples.withColumn("group", lit(0)), problems, iterations, tolerance
    )
    return OneVsRestModel(classes, [models[problem] for problem in problems])
