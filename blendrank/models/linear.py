"""Ridge regression over named column expressions, shared by the predictive models."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from blendrank.football import STARTER_SLOTS
from blendrank.functions.quoting import literal
from blendrank.schemas import DOUBLE, TEXT, schema
from blendrank.sources.versioned import VersionedTable

Features = Mapping[str, Column]

_WEIGHTS_SCHEMA = schema(term=TEXT, weight=DOUBLE)


@dataclass(frozen=True)
class LinearModel:
    """A linear model fitted with MLlib, stored as a readable weights table and applied as a column expression."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Features, target: Column, ridge: float
    ) -> Self:
        """Fit in a single pass using the normal equations. With no training examples, the model predicts 0."""
        training_df = examples.select(
            target.alias("label"),
            *(value.alias(name) for name, value in features.items()),
        )
        if training_df.isEmpty():
            return cls(0.0, dict.fromkeys(features, 0.0))
        assembled_df = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(training_df)
        model = LinearRegression(solver="normal", regParam=ridge).fit(assembled_df)
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    def predict(self, features: Features) -> Column:
        return sum(
            (features[name] * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish a table with one row for the intercept and one per weight. Previous versions are retained."""
        terms = {"intercept": self.intercept, **self.weights}
        rows_sql = ", ".join(
            f"struct({literal(term)}, {literal(float(weight))})"
            for term, weight in terms.items()
        )
        df = (
            spark.range(0, 1, numPartitions=1)
            .selectExpr(f"inline(array({rows_sql}))")
            .toDF(*_WEIGHTS_SCHEMA.names)
        )
        VersionedTable(spark, path, _WEIGHTS_SCHEMA).publish(df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        terms = dict(VersionedTable(spark, path, _WEIGHTS_SCHEMA).read().collect())
        if not terms:
            raise FileNotFoundError(f"no model was saved at {path}")
        return cls(terms.pop("intercept"), terms)


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1.0).otherwise(0.0)


def position_indicators() -> dict[str, Column]:
    """One-hot encode the starting positions. All other positions form the reference category."""
    return {
        f"is_{position.lower()}": indicator(col("position") == position)
        for position in STARTER_SLOTS
    }
