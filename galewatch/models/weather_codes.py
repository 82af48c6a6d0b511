"""Predict the weather code from a day's six measures with a decision tree."""

from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.forecasts.city_days import MAX_PLAUSIBLE_MAGNITUDE
from galewatch.schemas import MEASURES

# WMO codes range from 0 to 99. Out-of-range codes are taken modulo 100 when choosing splits.
SPLIT_CLASSES = 100
TREE_DEPTH = 7


def _build_feature_vector(magnitude: float) -> Column:
    """Assemble the measures into a vector, clipping NaN, infinities and sentinels into range."""
    clipped = (
        F.greatest(F.least(name, F.lit(magnitude)), F.lit(-magnitude))
        for name in MEASURES
    )
    return array_to_vector(F.array(*clipped)).alias("features")


@dataclass(frozen=True)
class WeatherCodeModel:
    """Decision tree with the most frequent code per leaf. `tree` is None without training data."""

    tree: DecisionTreeClassificationModel | None
    leaf_codes: list[int]
    magnitude: float

    @classmethod
    def fit(
        cls,
        silver_df: DataFrame,
        max_depth: int = TREE_DEPTH,
        magnitude: float = MAX_PLAUSIBLE_MAGNITUDE,
    ) -> "WeatherCodeModel":
        """Fit the model on all rows with a weather code, for any number of distinct codes.

        Measures are clipped to plus or minus `magnitude`.
        """
        train_df = silver_df.dropna(subset="weather_code").select(
            "weather_code", _build_feature_vector(magnitude)
        )
        if train_df.isEmpty():
            return cls(None, [], magnitude)
        # Declaring the number of classes saves the classifier a pass over the data.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": SPLIT_CLASSES}}
        label = F.pmod("weather_code", F.lit(SPLIT_CLASSES)).cast("double")
        tree = DecisionTreeClassifier(maxDepth=max_depth, seed=0, leafCol="leaf").fit(
            train_df.select("features", label.alias("label", metadata=label_metadata))
        )
        code_counts_df = (
            tree.transform(train_df).groupBy("leaf", "weather_code").count()
        )
        most_frequent_code = F.min_by(
            "weather_code", F.struct(-F.col("count"), "weather_code")
        )
        code_by_leaf = dict(
            code_counts_df.groupBy("leaf").agg(most_frequent_code).collect()
        )
        return cls(
            tree, [code_by_leaf[leaf] for leaf in sorted(code_by_leaf)], magnitude
        )

    def predict(self, silver_df: DataFrame) -> DataFrame:
        """Add `predicted_code`: a code seen in training, or null if there was no training data."""
        if self.tree is None:
            return silver_df.withColumn("predicted_code", F.lit(None).cast("int"))
        code = F.get(F.lit(self.leaf_codes), F.col("leaf").cast("int")).alias(
            "predicted_code"
        )
        with_leaf_df = self.tree.transform(
            silver_df.select("*", _build_feature_vector(self.magnitude))
        )
        return with_leaf_df.select(*silver_df.columns, code)

    def repair(self, silver_df: DataFrame) -> DataFrame:
        """Impute missing weather codes with predictions so that they no longer block a load."""
        code = F.coalesce("weather_code", "predicted_code")
        return (
            self.predict(silver_df)
            .withColumn("weather_code", code)
            .drop("predicted_code")
        )
