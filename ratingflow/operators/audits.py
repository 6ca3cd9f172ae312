"""Data quality metrics for pipeline inputs and features."""

from collections.abc import Sequence
from functools import reduce
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.features import FEATURES, LABEL
from ratingflow.operators.ratings import ID_COLUMNS, get_valid_ratings

DATASETS = ("train", "val")
LINE_VERDICTS = ("header", "short", "bad_rating", "accepted")
COVERAGE_METRICS = (
    "n_rows",
    "n_usable",
    "n_users",
    "n_businesses",
    "n_repeated_pairs",
    "n_conflicting_pairs",
    "n_no_user_profile",
    "n_no_business_profile",
    "n_user_only_here",
    "n_business_only_here",
    "n_pair_in_both",
)
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# Cap the partition count, because a single task merges the quantile summaries of all partitions.
MAX_SUMMARIES = 4000


def summarize_rating_lines(classified_lines: DataFrame) -> DataFrame:
    """For each rating file, count lines by verdict and duplicate pairs, and flag a header that looks like data."""
    accepted_ids = [
        F.expr(f"if(verdict = 'accepted', {key}, NULL) AS {key}") for key in ID_COLUMNS
    ]
    return (
        classified_lines.groupBy("file_name", "verdict", *accepted_ids)
        .agg(F.expr("count(*) AS n"), F.expr("count(rating) > 0 AS has_rating"))
        .groupBy("file_name")
        .agg(
            F.expr("sum(n) AS n_lines"),
            *(
                F.expr(f"sum(if(verdict = '{verdict}', n, 0)) AS n_{verdict}")
                for verdict in LINE_VERDICTS
            ),
            F.expr("sum(if(verdict = 'accepted', n - 1, 0)) AS n_repeated"),
            F.expr(
                "bool_or(verdict = 'header' AND has_rating) AS header_looks_like_data"
            ),
        )
    )


def rating_coverage(
    raw_ratings: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Compute ``COVERAGE_METRICS`` from raw ratings for each ``dataset``.

    Both datasets are aggregated together, once each by pair, user and business, which avoids
    row-level joins.
    """
    ratings = get_valid_ratings(raw_ratings)
    counts = [F.expr(f"count_if(dataset = '{name}') AS n_{name}") for name in DATASETS]
    rating_bounds = [
        F.expr(f"{agg_func}(if(dataset = '{name}', rating, NULL)) AS {agg_func}_{name}")
        for name in DATASETS
        for agg_func in ("min", "max")
    ]
    metric_dfs = [
        _unpivot_by_dataset(raw_ratings.agg(*counts), n_rows="n_{own}"),
        _unpivot_by_dataset(
            ratings.groupBy(*ID_COLUMNS).agg(*counts, *rating_bounds),
            n_usable="n_{own}",
            n_repeated_pairs="if(n_{own} > 1, 1, 0)",
            n_conflicting_pairs="if(min_{own} < max_{own}, 1, 0)",
            n_pair_in_both="if(n_{other} > 0, n_{own}, 0)",
        ),
        _unpivot_by_dataset(
            count_ratings_by_id(ratings, users, "user_id"),
            n_users="least(n_{own}, 1)",
            n_no_user_profile="if(has_profile, 0, n_{own})",
            n_user_only_here="if(n_{other} > 0, 0, n_{own})",
        ),
        _unpivot_by_dataset(
            count_ratings_by_id(ratings, businesses, "business_id"),
            n_businesses="least(n_{own}, 1)",
            n_no_business_profile="if(has_profile, 0, n_{own})",
            n_business_only_here="if(n_{other} > 0, 0, n_{own})",
        ),
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            metric_dfs,
        )
        .groupBy("dataset")
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in COVERAGE_METRICS
            )
        )
    )


def _unpivot_by_dataset(wide_df: DataFrame, **metrics: str) -> DataFrame:
    """Unpivot each row into one row per ``dataset``.

    Each metric is a SQL template in which ``{own}`` is the output row's dataset and ``{other}`` is the other one.
    """
    template = ", ".join(
        ["'{own}' AS dataset", *(f"{expr} AS {name}" for name, expr in metrics.items())]
    )
    structs = (
        f"struct({template.format(own=own, other=other)})"
        for own, other in permutations(DATASETS)
    )
    return wide_df.selectExpr(f"inline(array({', '.join(structs)}))")


def count_ratings_by_id(ratings: DataFrame, profiles: DataFrame, key: str) -> DataFrame:
    """Count ratings per user or business in each ``dataset`` and add a ``has_profile`` flag."""
    return (
        ratings.groupBy(key)
        .agg(
            *(F.expr(f"count_if(dataset = '{name}') AS n_{name}") for name in DATASETS)
        )
        .join(profiles.selectExpr(key, "true AS has_profile").distinct(), key, "left")
        .fillna({"has_profile": False})
    )


def profile_features(table: DataFrame) -> DataFrame:
    """Compute count, min, max, mean, standard deviation and label correlation per ``dataset`` and feature."""
    values = ", ".join(f"double({name})" for name in FEATURES)
    has_variance = "min(value) < max(value) AND min(label) < max(label)"
    correlation = (
        "try_divide(covar_pop(value, label), stddev_pop(value) * stddev_pop(label))"
    )
    return (
        table.selectExpr(
            "dataset",
            f"double({LABEL}) AS label",
            f"posexplode(array({values})) AS (feature, value)",
        )
        .groupBy("dataset", "feature")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("avg(value) AS mean_value"),
            F.expr("stddev_pop(value) AS std_value"),
            F.expr(f"if({has_variance}, {correlation}, NULL) AS label_correlation"),
        )
        .withColumn("feature", F.get(F.lit(list(FEATURES)), F.col("feature")))
    )


def feature_percentiles(
    table: DataFrame, features: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles for all features in one pass, using mergeable, bounded-size summaries."""
    quantiles = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    entries = (
        f"'{name}', percentile_approx(double({name}), {quantiles}, {PERCENTILE_ACCURACY})"
        for name in features
    )
    return (
        table.coalesce(MAX_SUMMARIES)
        .selectExpr("count(*) AS n_rows", f"map({', '.join(entries)}) AS estimates")
        .selectExpr("n_rows", "explode(estimates) AS (feature, values)")
        .selectExpr("feature", "n_rows", "posexplode(values) AS (position, estimate)")
        .withColumn("percentile", F.get(F.lit(list(percentiles)), F.col("position")))
        .select("feature", "percentile", "n_rows", "estimate")
    )
