"""The classifier shared by all risk models: a ridge logistic regression on hashed features.

Categorical features such as provider are hashed, so no vocabulary is built and unseen or null values need no special
handling. The ridge penalty does not scale with the row count: it shrinks rare categories towards the mean and has
little effect on frequent ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

# Fallback risk score when the training set is empty.
DEFAULT_RISK = 0.5


@dataclass(frozen=True)
class RiskClassifier:
    """A binary classifier on ``numbers`` (roughly unit-scale columns) and ``categories`` (string or boolean columns).

    Features are hashed into a fixed ``2 ** feature_bits`` buckets. Allow about 16 buckets per distinct category.
    """

    label: str
    numbers: Sequence[str]
    categories: Sequence[str]
    penalty: float = 4.0
    max_iterations: int = 30
    feature_bits: int = 17

    def train(self, train_df: DataFrame, model_path: str) -> bool:
        """Fit on all of ``train_df`` and save the model to a new path. Return False without saving if it is empty."""
        n_examples = train_df.count()
        if not n_examples:
            return False
        input_cols = [*self.numbers, *self.categories]
        hasher = FeatureHasher(
            inputCols=input_cols, outputCol="features", numFeatures=2**self.feature_bits
        )
        regression = LogisticRegression(
            family="binomial",
            regParam=self.penalty / n_examples,
            standardization=False,
            tol=1e-5,
            maxIter=self.max_iterations,
        )
        labelled = train_df.withColumn("label", col(self.label).cast("double"))
        Pipeline(stages=[hasher, regression]).fit(labelled).save(model_path)
        return True

    def score(self, df: DataFrame, model_path: str) -> DataFrame:
        """Add the saved model's positive-class probability as ``risk``."""
        scored = PipelineModel.load(model_path).transform(df)
        return scored.select(
            *df.columns, vector_to_array("probability")[1].alias("risk")
        )

    def train_and_score(
        self, train_df: DataFrame, scoring_df: DataFrame, model_path: str
    ) -> DataFrame:
        if self.train(train_df, model_path):
            return self.score(scoring_df, model_path)
        return scoring_df.withColumn("risk", lit(DEFAULT_RISK))
