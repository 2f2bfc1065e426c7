"""The fitted direction model and its scoring functions."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from barflow.functions.numbers import probability
from barflow.models.newton import FitResult
from barflow.operators.features import MODEL_FEATURE_NAMES, Momentum, momentum_sql


@dataclass(frozen=True)
class DirectionModel:
    """A logistic regression model that predicts whether the next bar's price is higher.

    `terms` holds the ordered (feature name, weight) pairs. `momentum` records the momentum variant used in training,
    so that scoring uses the same one.
    """

    intercept: float
    terms: tuple[tuple[str | None, float | None], ...]
    momentum: Momentum = "ratio"
    model_id: int | None = None

    @classmethod
    def from_fit(cls, fit: FitResult, momentum: Momentum) -> "DirectionModel":
        """Build a model from a fit on the four standard features."""
        return cls(
            fit.intercept,
            tuple(zip(MODEL_FEATURE_NAMES.values(), fit.weights, strict=True)),
            momentum,
        )

    @property
    def features(self) -> list[str | None]:
        return [name for name, _ in self.terms]

    @property
    def coefficients(self) -> list[float]:
        """The intercept, followed by the summed weight of each standard feature."""
        terms = self._usable_terms()
        return [
            self.intercept,
            *(
                sum(w for name, w in terms if name == feature)
                for feature in MODEL_FEATURE_NAMES.values()
            ),
        ]

    def log_odds(self) -> Column:
        """Return the log-odds of a price increase. Requires the columns added by `with_features`.

        Features are matched by exact name. Terms with an unknown name or a missing value contribute zero.
        """
        feature_exprs = {name: column for column, name in MODEL_FEATURE_NAMES.items()}
        feature_exprs[MODEL_FEATURE_NAMES["momentum_5"]] = momentum_sql(
            self.momentum, filled=True
        )
        products = (
            f"{weight!r}D * ({feature_exprs[name]})"
            for name, weight in self._usable_terms()
        )
        terms_sql = "".join(
            f" + if(abs({product}) < double('Infinity'), {product}, 0D)"
            for product in products
        )
        return expr(f"double('{self.intercept!r}'){terms_sql}")

    def score(self, features: DataFrame) -> DataFrame:
        """Add `prediction`, `probability_0` and `probability_1`."""
        return with_scores(features, self.log_odds())

    def _usable_terms(self) -> list[tuple[str, float]]:
        known_terms = (
            (name, weight)
            for name, weight in self.terms
            if name in MODEL_FEATURE_NAMES.values()
        )
        return sorted(
            (name, weight)
            for name, weight in known_terms
            if weight is not None and math.isfinite(weight)
        )


def with_scores(df: DataFrame, log_odds: Column) -> DataFrame:
    """Add the predicted class and both class probabilities from `log_odds`. A probability of 0.5 predicts class 0."""
    scored = df.withColumn("_log_odds", log_odds).withColumn(
        "probability_1", probability("_log_odds")
    )
    return scored.selectExpr(
        "* EXCEPT (_log_odds)",
        "1 - probability_1 AS probability_0",
        "int(_log_odds > 0) AS prediction",
    )
