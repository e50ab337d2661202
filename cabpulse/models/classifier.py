"""Logistic regression on categorical features, trained on aggregated counts instead of individual rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, log2

from cabpulse.session import checkpoint

NUM_HASHED_FEATURES = 1 << 14

# Train until the relative loss improvement is below this tolerance. Spark also requires maxIter, so use its maximum.
TOLERANCE = 1e-6
NO_ITERATION_LIMIT = 2**31 - 1

# Inverse variance of the prior on each coefficient. Shrinks the coefficients of rare categories towards 0.
PRIOR_PRECISION = 10.0


@dataclass(frozen=True)
class Classifier:
    """A fitted binary classifier. If either class had no examples, it has no pipeline and predicts the base rate."""

    pipeline: PipelineModel | None
    base_rate: float

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], label: str
    ) -> Classifier:
        """Train on all ``examples`` to predict a boolean ``label``. Features may be of any type and may be null.

        Identical examples are aggregated into one weighted row, so the optimizer iterates over a table
        that stays bounded as the archive grows. Feature hashing avoids an extra pass to index the categories.
        """
        example_counts = examples.groupBy(
            *features, col(label).cast("double").alias("_label")
        ).count()
        weighted_examples = checkpoint(
            example_counts.sortWithinPartitions(*features, "_label")
        )
        label_counts = dict(weighted_examples.groupBy("_label").sum("count").collect())
        total = sum(label_counts.values())
        base_rate = (label_counts.get(1.0, 0) + 1) / (total + 2)
        if len(label_counts) < 2:
            return cls(None, base_rate)

        hasher = FeatureHasher(
            inputCols=list(features),
            categoricalCols=list(features),
            numFeatures=NUM_HASHED_FEATURES,
            outputCol="_features",
        )
        regression = LogisticRegression(
            featuresCol="_features",
            labelCol="_label",
            weightCol="count",
            probabilityCol="_probabilities",
            regParam=PRIOR_PRECISION / total,
            standardization=False,
            tol=TOLERANCE,
            maxIter=NO_ITERATION_LIMIT,
        )
        return cls(
            Pipeline(stages=[hasher, regression]).fit(weighted_examples), base_rate
        )

    @property
    def losses(self) -> list[float]:
        """The training loss after each iteration."""
        return (
            []
            if self.pipeline is None
            else self.pipeline.stages[-1].summary.objectiveHistory
        )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability as ``output_col``. The value is never null."""
        if self.pipeline is None:
            return df.withColumn(output_col, lit(self.base_rate))
        probability = vector_to_array(col("_probabilities"))[1]
        return self.pipeline.transform(df).select(
            *df.columns, probability.alias(output_col)
        )


def log_bucket(value: Column, buckets_per_doubling: int = 1) -> Column:
    """Bucket a positive value on a log2 scale. Return null for any other value."""
    return floor(log2(value) * buckets_per_doubling)
