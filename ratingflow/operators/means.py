"""Baseline predictors: mean ratings as the final fallback, and damped biases as a more accurate alternative."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.scaling.joins import with_hash_join_hint, skew_join
from ratingflow.scaling.scratch import materialize

BUSINESS_DAMPING = 10
USER_DAMPING = 5
BIAS_CHECKPOINT_INTERVAL = 5


def mean_ratings(ratings: DataFrame, key: str) -> DataFrame:
    """Compute ``n_ratings`` and ``mean_rating`` per ``user_id`` or ``business_id``."""
    return ratings.groupBy(key).agg(
        F.expr("count(*) AS n_ratings"), F.expr("avg(rating) AS mean_rating")
    )


def mean_of_means(
    user_mean: str = "user_mean", business_mean: str = "business_mean"
) -> Column:
    """Average the user and business means, falling back to whichever is non-null, then to ``global_mean``."""
    return F.expr(
        f"coalesce(({user_mean} + {business_mean}) / 2, {user_mean}, {business_mean}, global_mean)"
    )


@dataclass(frozen=True)
class RatingMeans:
    """The mean rating of each user and of each business."""

    users: DataFrame
    businesses: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame) -> "RatingMeans":
        """Compute user and business means. Business means are materialized because the global mean reuses them."""
        return cls(
            mean_ratings(ratings, "user_id"),
            materialize(mean_ratings(ratings, "business_id")),
        )

    def overall(self) -> Column:
        """Return the global mean rating as a scalar subquery, which is null if there are no ratings."""
        return self.businesses.selectExpr(
            "sum(rint(n_ratings * mean_rating)) / sum(n_ratings)"
        ).scalar()

    def attach(self, df: DataFrame, keys_from: DataFrame | None = None) -> DataFrame:
        """Add ``user_mean`` and ``business_mean`` (null for unseen ids), and ``global_mean``."""
        keys_from = df if keys_from is None else keys_from
        for entity, means in (("user", self.users), ("business", self.businesses)):
            key = f"{entity}_id"
            df = skew_join(
                df,
                means.selectExpr(key, f"mean_rating AS {entity}_mean"),
                key,
                keys_from=keys_from,
            )
        return df.withColumn("global_mean", self.overall())


@dataclass(frozen=True)
class BaselineBiases:
    """User and business biases relative to the global ``mean``. Each table has an id, ``n_ratings`` and ``bias``."""

    mean: float | None
    users: DataFrame
    businesses: DataFrame


def fit_baseline_biases(ratings: DataFrame, n_passes: int = 10) -> BaselineBiases:
    """Alternately fit business and user biases, each on the other's residuals.

    Damping shrinks the biases of ids with few ratings towards 0. Passes between checkpoints form
    a single query plan, so the ratings are shuffled once per key rather than once per pass.
    """
    if n_passes < 1:
        raise ValueError("n_passes must be at least 1")
    global_mean = ratings.agg(F.avg("rating")).first()[0]

    def fit_biases(
        key: str, damping: int, other_key: str, other_biases: DataFrame | None
    ) -> DataFrame:
        if other_biases is None:
            ratings_with_bias = ratings.withColumn("bias", F.lit(0.0))
        else:
            ratings_with_bias = skew_join(
                ratings,
                with_hash_join_hint(other_biases.select(other_key, "bias"), ratings),
                other_key,
                "inner",
            )
        bias_expr = (
            f"sum(rating - {global_mean or 0.0!r}D - bias) / (count(*) + {damping})"
        )
        return ratings_with_bias.groupBy(key).agg(
            F.expr("count(*) AS n_ratings"), F.expr(f"{bias_expr} AS bias")
        )

    user_biases = None
    for iteration in range(1, n_passes + 1):
        business_biases = fit_biases(
            "business_id", BUSINESS_DAMPING, "user_id", user_biases
        )
        if iteration % BIAS_CHECKPOINT_INTERVAL == 0 or iteration == n_passes:
            business_biases = materialize(business_biases)
        user_biases = fit_biases(
            "user_id", USER_DAMPING, "business_id", business_biases
        )
    return BaselineBiases(global_mean, user_biases, business_biases)
