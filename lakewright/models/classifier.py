"""Logistic regression over SQL-defined features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from lakewright.operators.rows import union_by_name
from lakewright.sqltext import quote_columns, literal_rows

HASHED_FEATURES = 4096
MAX_ITERATIONS = 50
# Weight of the synthetic row added for each class. It keeps the fit well defined when a class is
# missing from the training data.
PRIOR_WEIGHT = 0.01


@dataclass(frozen=True)
class Classifier:
    """A binary classifier that predicts the probability of the positive class.

    Categorical features are hashed, so no vocabulary is built and unseen values need no special
    handling. Each numeric feature gets a missing-value indicator. The saved model includes the
    feature expressions, which prevents training-serving skew.

    Attributes:
        numbers: SQL expressions for the numeric features.
        categories: SQL expressions for the categorical features.
    """

    numbers: Sequence[str]
    categories: Sequence[str]
    regularization: float = 0.002

    def train(self, df: DataFrame, label: Column, model_path: str) -> None:
        """Fit the model and save it to ``model_path``, which must not already exist."""
        prior_rows = [(0.0, PRIOR_WEIGHT), (1.0, PRIOR_WEIGHT)]
        training_df = union_by_name(
            [
                df.withColumns({"_label": label.cast("double"), "_weight": lit(1.0)}),
                literal_rows(
                    df.sparkSession, prior_rows, "_label double, _weight double"
                ),
            ]
        )
        feature_exprs = [
            *(f"CAST({expr} AS double)" for expr in self.numbers),
            *(f"CASE WHEN ({expr}) IS NULL THEN 1D END" for expr in self.numbers),
            *(f"CAST({expr} AS string)" for expr in self.categories),
        ]
        feature_cols = [f"_feature_{i}" for i in range(len(feature_exprs))]
        projection = ", ".join(
            f"{expr} AS {name}" for expr, name in zip(feature_exprs, feature_cols)
        )
        stages = [
            SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__"),
            FeatureHasher(
                inputCols=feature_cols,
                outputCol="_features",
                numFeatures=HASHED_FEATURES,
            ),
            LogisticRegression(
                featuresCol="_features",
                labelCol="_label",
                weightCol="_weight",
                probabilityCol="_chances",
                regParam=self.regularization,
                maxIter=MAX_ITERATIONS,
            ),
        ]
        Pipeline(stages=stages).fit(training_df).save(model_path)


def score(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Load a saved model and add each row's positive-class probability as ``output_col``."""
    scored_df = PipelineModel.load(model_path).transform(df)
    return scored_df.select(
        *quote_columns(df.columns), vector_to_array("_chances")[1].alias(output_col)
    )
