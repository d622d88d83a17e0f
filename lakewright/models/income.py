"""Predict which census respondents have a high income."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from lakewright.models import classifier

# Race and sex are deliberately excluded from the features. Numeric features are centred on a
# typical value, so missing values are effectively imputed with that value.
INCOME_MODEL = classifier.Classifier(
    numbers=[
        "CASE WHEN age > 0 THEN age - 40D END",
        "CASE WHEN age > 0 THEN abs(age - 45D) - 12 END",
        "`education.num` - 10D",
        "`hours.per.week` - 40D",
        "ln(1D + greatest(`capital.gain`, 0))",
        "ln(1D + greatest(`capital.loss`, 0))",
    ],
    categories=["lower(trim(workclass))", "occupation"],
    regularization=0.01,
)


def train(census: DataFrame, model_path: str) -> None:
    """Train on the rows with a known income label and save the model."""
    labelled_df = census.filter(col("income").isin("high", "low"))
    INCOME_MODEL.train(labelled_df, col("income") == "high", model_path)


def score(census: DataFrame, model_path: str) -> DataFrame:
    """Return each respondent's ``high_income_chance``, the maximum probability over their rows."""
    scored_df = classifier.score(
        census.filter(isnotnull("respondent_id")), model_path, "chance"
    )
    return scored_df.groupBy("respondent_id").agg(
        F.max("chance").alias("high_income_chance")
    )
