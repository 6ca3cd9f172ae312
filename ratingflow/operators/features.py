"""Build the tree model's 14 features from user and business profiles, imputing missing values."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions import profiles
from ratingflow.operators.profiles import active_profiles, get_latest_profiles
from ratingflow.scaling.joins import skew_join
from ratingflow.scaling.scratch import materialize
from ratingflow.scaling.sizing import (
    input_bytes,
    is_small,
    shuffle_partitions,
    sized_shuffles,
)
from ratingflow.scaling.threads import run_concurrently

USER_FEATURES = (
    "avg_user_rating",
    "tot_user_reviews",
    "user_funny",
    "user_cool",
    "user_fans",
    "user_useful",
)
BUSINESS_FEATURES = (
    "avg_bus_rating",
    "tot_bus_reviews",
    "bus_is_restaurant",
    "restaurant_attire",
    "restaurant_price",
    "bus_is_open",
    "review_count",
    "bus_is_shop",
)
FEATURES = USER_FEATURES + BUSINESS_FEATURES
LABEL = "true_rating"
# A hash join's build table cannot spill and needs several times the on-disk size of its profile partition.
MAX_HASHED_BYTES = 64 << 20

# Missing values are imputed with either the mean over active profiles or a constant.
MEAN_DEFAULTS = (
    "avg_user_rating",
    "user_funny",
    "user_cool",
    "user_fans",
    "user_useful",
    "avg_bus_rating",
)
CONSTANT_DEFAULTS = {
    "tot_user_reviews": 0,
    "tot_bus_reviews": 0,
    "bus_is_restaurant": False,
    "restaurant_attire": 0,
    "restaurant_price": 0,
    "bus_is_open": True,
    "review_count": 0,
    "bus_is_shop": False,
}


def extract_user_features(users: DataFrame) -> DataFrame:
    """Extract features from each user profile row, preserving nulls."""
    return users.withColumn(
        "avg_user_rating", profiles.finite_or_null("average_stars")
    ).selectExpr(
        "line_id",
        "user_id",
        "avg_user_rating",
        "review_count AS tot_user_reviews",
        *(
            f"double({name}) AS user_{name}"
            for name in ("funny", "cool", "fans", "useful")
        ),
    )


def extract_business_features(businesses: DataFrame) -> DataFrame:
    """Extract features from each business profile row. Attire and price are 0 for non-restaurants."""

    def restaurant_code_or_zero(code: Column) -> Column:
        return F.coalesce(F.when(F.col("bus_is_restaurant"), code), F.lit(0))

    return businesses.withColumn("bus_is_restaurant", profiles.is_restaurant()).select(
        "line_id",
        "business_id",
        profiles.finite_or_null("stars").alias("avg_bus_rating"),
        F.col("review_count").alias("tot_bus_reviews"),
        "bus_is_restaurant",
        restaurant_code_or_zero(profiles.attire_code()).alias("restaurant_attire"),
        restaurant_code_or_zero(profiles.price_code()).alias("restaurant_price"),
        profiles.is_open().alias("bus_is_open"),
        "review_count",
        profiles.is_shop().alias("bus_is_shop"),
    )


def current_user_features(users: DataFrame) -> DataFrame:
    return get_latest_profiles(extract_user_features(users), "user_id")


def current_business_features(businesses: DataFrame) -> DataFrame:
    return get_latest_profiles(extract_business_features(businesses), "business_id")


def profile_means(
    ratings: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Return one row of feature means over profiles whose id has a rating, including superseded rows."""
    user_rows = active_profiles(extract_user_features(users), ratings, "user_id")
    business_rows = active_profiles(
        extract_business_features(businesses), ratings, "business_id"
    )
    return user_rows.unionByName(business_rows, allowMissingColumns=True).selectExpr(
        "count(user_id) AS n_user_rows",
        "count(business_id) AS n_business_rows",
        *(f"coalesce(avg({name}), 0D) AS {name}" for name in MEAN_DEFAULTS),
    )


@dataclass(frozen=True)
class FeatureBuilder:
    """Joins features onto user-business pairs, using the same logic for training and serving."""

    users: DataFrame
    businesses: DataFrame
    means: dict[str, float]

    @classmethod
    def fit(
        cls, ratings: DataFrame, users: DataFrame, businesses: DataFrame
    ) -> "FeatureBuilder":
        """Fit the imputation means on the ids in ``ratings``, usually the union of training and validation."""
        with sized_shuffles(ratings, users, businesses):
            results = run_concurrently(
                ratings.sparkSession,
                lambda: materialize(current_user_features(users)),
                lambda: materialize(current_business_features(businesses)),
                lambda: materialize(
                    profile_means(ratings, users, businesses).select(*MEAN_DEFAULTS)
                )
                .first()
                .asDict(),
            )
        return cls(*results)

    def attach(self, df: DataFrame, keys_from: DataFrame | None = None) -> DataFrame:
        """Add all features to user-business pairs. No row is dropped or duplicated, and no feature is null.

        User features are wider, so they are joined last. This also leaves the result partitioned by user.
        """
        keys_from = df if keys_from is None else keys_from
        return self.attach_user(
            self.attach_business(df, keys_from), keys_from
        ).selectExpr(*df.columns, *FEATURES)

    def attach_user(
        self, df: DataFrame, keys_from: DataFrame | None = None
    ) -> DataFrame:
        joined = skew_join(
            df, _hint_hash_join_if_fits(self.users), "user_id", keys_from=keys_from
        )
        return joined.selectExpr(*df.columns, *map(self._or_default, USER_FEATURES))

    def attach_business(
        self, df: DataFrame, keys_from: DataFrame | None = None
    ) -> DataFrame:
        joined = skew_join(
            df,
            _hint_hash_join_if_fits(self.businesses),
            "business_id",
            keys_from=keys_from,
        )
        return joined.selectExpr(*df.columns, *map(self._or_default, BUSINESS_FEATURES))

    def labeled(
        self, ratings: DataFrame, keys_from: DataFrame | None = None
    ) -> DataFrame:
        """Return a labeled feature table: the non-rating input columns, then the features, then the label."""
        return self.attach(ratings, keys_from).selectExpr(
            "* EXCEPT (rating)", f"rating AS {LABEL}"
        )

    def _or_default(self, feature: str) -> str:
        default = (
            f"double('{self.means[feature]!r}')"
            if feature in MEAN_DEFAULTS
            else CONSTANT_DEFAULTS[feature]
        )
        return f"coalesce({feature}, {default}) AS {feature}"


def coalesce_with_level(
    value_col: str, level_col: str, *sources: Column | str
) -> list[Column]:
    """Return the first non-null source as ``value_col`` and its 1-based position as ``level_col``."""
    positions = (
        F.when(F.isnotnull(source), position)
        for position, source in enumerate(sources, 1)
    )
    return [
        F.coalesce(*sources).alias(value_col),
        F.coalesce(*positions).alias(level_col),
    ]


def _hint_hash_join_if_fits(features: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if the features are too large to broadcast but fit in memory per partition.

    This avoids sorting and spilling the ratings.
    """
    fits_in_memory = input_bytes(features) <= MAX_HASHED_BYTES * shuffle_partitions(
        features
    )
    return (
        features.hint("shuffle_hash")
        if fits_in_memory and not is_small(features)
        else features
    )
