"""Error metrics for blended predictions. Inputs must have ``rating``, ``cf_pred`` and ``model_pred`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.blending import CF_WEIGHT, blend, to_hundredths
from ratingflow.functions.ratings import assign_fold
from ratingflow.functions.statistics import rmse
from ratingflow.scaling.joins import skew_join

N_FITTING_FOLDS = 3


def predictor_errors() -> list[Column]:
    """Return aggregates for ``n_ratings`` and the RMSE of the collaborative filtering, model and hybrid predictions."""
    errors = (
        rmse(f"{name}_pred").alias(f"{name}_rmse") for name in ("cf", "model", "hybrid")
    )
    return [F.count("*").alias("n_ratings"), *errors]


def overall_errors(predictions: DataFrame, train: DataFrame) -> DataFrame:
    """Return one row with ``predictor_errors`` and the baseline RMSE of always predicting the training mean."""
    n_ratings, *errors = predictor_errors()
    with_baseline = predictions.withColumn(
        "baseline", train.agg(F.avg("rating")).scalar()
    )
    return with_baseline.agg(
        n_ratings, rmse("baseline").alias("baseline_rmse"), *errors
    )


def sweep_blend_weights(predictions: DataFrame, step_pct: int = 10) -> DataFrame:
    """Compute the RMSE of the rounded blend at each weight from 0 to 100% in a single pass."""
    scores = (
        F.struct(
            rmse(to_hundredths(blend(pct / 100))).alias("rmse"),
            F.lit(pct).alias("cf_weight_pct"),
        )
        for pct in range(0, 101, step_pct)
    )
    return (
        predictions.agg(
            F.count("*").alias("n_ratings"), F.array(*scores).alias("scores")
        )
        .selectExpr(
            "n_ratings", "inline(scores)", "array_min(scores).cf_weight_pct AS best"
        )
        .selectExpr(
            "cf_weight_pct", "n_ratings", "rmse", "cf_weight_pct = best AS is_best"
        )
    )


def error_by_segment(predictions: DataFrame, train: DataFrame) -> DataFrame:
    """Compute ``predictor_errors`` by actual rating, user and business history length, and business type."""
    df = predictions
    for entity in ("user", "business"):
        rating_counts = train.groupBy(f"{entity}_id").agg(
            F.count("*").alias(f"n_{entity}")
        )
        df = skew_join(df, rating_counts, f"{entity}_id", keys_from=predictions)

    def bucketize_count(col: str) -> str:
        return f"CASE WHEN {col} >= 40 THEN '40+' WHEN {col} >= 10 THEN '10-39' WHEN {col} >= 1 THEN '1-9' ELSE '0' END"

    segments = f"""stack(4,
        'rating', string(rating),
        'user_history', {bucketize_count("n_user")},
        'business_history', {bucketize_count("n_business")},
        'business_kind', CASE WHEN bus_is_restaurant AND bus_is_shop THEN 'both'
                              WHEN bus_is_restaurant THEN 'restaurant'
                              WHEN bus_is_shop THEN 'shop' ELSE 'other' END) AS (dimension, segment)"""
    return (
        df.selectExpr("*", segments)
        .groupBy("dimension", "segment")
        .agg(*predictor_errors())
    )


def fit_weights_by_source(predictions: DataFrame) -> DataFrame:
    """Fit a least-squares blend weight per ``cf_source`` on three folds and evaluate it on the other two.

    With ``e = model_pred - rating`` and ``d = cf_pred - model_pred``, the blend's error is ``e + w * d``.
    The squared error is quadratic in ``w``, so three sums give the optimal weight and the RMSE at any weight.
    """
    stats = (
        predictions.withColumn("is_fit", assign_fold() < N_FITTING_FOLDS)
        .selectExpr("*", "model_pred - rating AS e", "cf_pred - model_pred AS d")
        .groupBy("cf_source")
        .agg(
            F.expr("count_if(is_fit) AS n_fit"),
            F.expr("count_if(NOT is_fit) AS n_test"),
            F.expr(
                "sqrt(avg(pow(cf_pred - rating, 2)) FILTER (WHERE NOT is_fit)) AS cf_rmse"
            ),
            F.expr(
                "try_divide(-sum(if(is_fit, e * d, 0)), sum(if(is_fit, d * d, 0))) AS best"
            ),
            F.expr("avg(e * e) FILTER (WHERE NOT is_fit) AS ee"),
            F.expr("avg(e * d) FILTER (WHERE NOT is_fit) AS ed"),
            F.expr("avg(d * d) FILTER (WHERE NOT is_fit) AS dd"),
        )
        .withColumn(
            "cf_weight",
            F.expr(f"greatest(0D, least(1D, coalesce(best, {CF_WEIGHT}D)))"),
        )
    )

    def build_holdout_rmse(weight: str) -> str:
        return f"sqrt(abs(ee + 2 * {weight} * ed + {weight} * {weight} * dd))"

    return stats.selectExpr(
        "cf_source",
        "n_fit",
        "n_test",
        "cf_rmse",
        "cf_weight",
        f"{build_holdout_rmse('cf_weight')} AS learned_rmse",
        f"{build_holdout_rmse(f'{CF_WEIGHT}D')} AS default_rmse",
    )
