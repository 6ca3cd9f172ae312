"""Jobs that train, tune, promote and evaluate the tree model."""

import logging
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame, SparkSession

from ratingflow.models.boosting import DEFAULT_TREES, RatingModel, TreeSettings
from ratingflow.models.inspection import explain_predictions, feature_importance
from ratingflow.models.store import (
    SERVING,
    add_model,
    promote,
    read_model,
    saved_models,
)
from ratingflow.models.tuning import (
    FULL_SPACE,
    SearchSpace,
    TrialLog,
    rank_trials,
    search_settings,
)
from ratingflow.models.validation import (
    compare_features,
    cross_validate_model,
    learning_curve,
)
from ratingflow.operators.categories import with_kind_means_elsewhere
from ratingflow.operators.features import (
    BUSINESS_FEATURES,
    FEATURES,
    LABEL,
    USER_FEATURES,
    FeatureBuilder,
)
from ratingflow.operators.ratings import ID_COLUMNS
from ratingflow.plans.features import fit_feature_builder
from ratingflow.scaling.joins import skew_join
from ratingflow.scaling.scratch import (
    COMPACT_WRITE_OPTIONS,
    materialize,
    materialize_parts,
    release,
)
from ratingflow.scaling.sizing import (
    is_small,
    sized_shuffles,
    create_small_df,
    repartition_if_small,
    build_key_batch_filters,
)
from ratingflow.scaling.threads import run_concurrently, map_concurrently
from ratingflow.sources.data_folder import DataFolder
from ratingflow.sources.output_folder import OutputFolder

log = logging.getLogger(__name__)

MODEL_INPUTS = ("ratings_train", "ratings_val", "business_profiles", "user_profiles")
LEARNING_CURVE_TREE_SETTINGS = TreeSettings(n_trees=100, max_depth=2, learning_rate=0.2)
FEATURE_SETS = {
    "user": USER_FEATURES,
    "business": BUSINESS_FEATURES,
    "standard": FEATURES,
    "extended": (*FEATURES, "restaurant_mean", "shop_mean"),
}
_TRIALS_SCHEMA = (
    "trial_id int, l1_penalty double, l2_penalty double, column_share double, row_share double, "
    "learning_rate double, max_depth int, min_leaf_rows int, n_trees int, rmse double, is_best boolean"
)


def train_rating_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    n_trials: int = 100,
    space: SearchSpace = FULL_SPACE,
    seed: int = 0,
) -> DataFrame:
    """Tune hyperparameters on the validation set, refit the best model on the training set, and save it.

    Returns one row per trial; the L1/L2 penalties are null because MLlib's trees don't support them.
    Completed trials are recorded at ``model_path``, so a restart on the same data skips them.
    """
    data = DataFolder(spark, data_dir)
    folder = OutputFolder(spark, model_path)
    train, validation = materialize_feature_tables(
        fit_feature_builder(data), data.train(), data.validation()
    )
    if train.isEmpty():
        raise ValueError(
            f"{data.path} has no usable training rating, so the saved model is left as it is"
        )
    trial_log = TrialLog(folder, repr((data.fingerprint(*MODEL_INPUTS), space, seed)))
    trials = search_settings(train, validation, trial_log, n_trials, space, seed)
    best_trial = rank_trials(trials)[0]
    log.info("Best of %d trials: %s", len(trials), best_trial)
    with folder.commit() as commit:
        model = RatingModel.fit(train, best_trial.settings)
        add_model(
            commit,
            model,
            settings=asdict(best_trial.settings),
            n_train=train.count(),
            rmse=best_trial.rmse,
        )
    rows = (
        (
            trial.trial_id,
            None,
            None,
            *(getattr(trial.settings, name) for name in asdict(space)),
            trial.rmse,
            trial is best_trial,
        )
        for trial in trials
    )
    return create_small_df(spark, rows, _TRIALS_SCHEMA)


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    trees: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Fit a candidate on training ratings plus rating events, and promote it only if it beats the current model.

    The candidate reuses the hyperparameters of the current model, the one serving at ``model_path``.
    If no model is serving, one is first fitted on the training ratings with ``trees``.
    """
    data = DataFolder(spark, data_dir)
    folder = OutputFolder(spark, model_path)
    new_ratings = exclude_validation_pairs(data.events(), data.validation())
    train, validation, events = materialize_feature_tables(
        fit_feature_builder(data), data.train(), data.validation(), new_ratings
    )
    settings = TreeSettings(
        **saved_models(folder).get(SERVING, {}).get("settings", asdict(trees))
    )

    def fit_and_evaluate(table: DataFrame) -> tuple[RatingModel, dict]:
        model = RatingModel.fit(table, settings)
        return model, {
            "settings": asdict(settings),
            "n_train": table.count(),
            "rmse": model.rmse(validation),
        }

    def register_current_model() -> None:
        with folder.commit() as initial_commit:
            if SERVING in saved_models(initial_commit):
                saved_models(initial_commit)[SERVING]["rmse"] = read_model(folder).rmse(
                    validation
                )
            else:
                model, metadata = fit_and_evaluate(train)
                add_model(initial_commit, model, **metadata)
            saved_models(initial_commit)["current"] = saved_models(initial_commit)[
                SERVING
            ]

    (candidate, candidate_metadata), _ = run_concurrently(
        spark, lambda: fit_and_evaluate(train.union(events)), register_current_model
    )
    n_val = validation.count()
    with folder.commit() as commit:
        add_model(commit, candidate, "candidate", **candidate_metadata)
        records = saved_models(commit)
        best_role = (
            "candidate"
            if n_val and records["candidate"]["rmse"] < records["current"]["rmse"]
            else "current"
        )
        promote(commit, best_role)
    return create_small_df(
        spark,
        [
            (
                role,
                records[role].get("n_train"),
                n_val,
                records[role]["rmse"],
                role == best_role,
            )
            for role in ("current", "candidate")
        ],
        "model string, n_train bigint, n_val bigint, rmse double, is_serving boolean",
    )


def holdout_learning_curve(
    spark: SparkSession,
    data_dir: str,
    trees: TreeSettings = LEARNING_CURVE_TREE_SETTINGS,
) -> DataFrame:
    """Compute a single model's training and validation error after every ten trees."""
    data = DataFolder(spark, data_dir)
    return learning_curve(
        *materialize_feature_tables(
            fit_feature_builder(data), data.train(), data.validation()
        ),
        trees,
    )


def model_cross_validation(
    spark: SparkSession, data_dir: str, trees: TreeSettings = DEFAULT_TREES
) -> DataFrame:
    """Estimate model error by five-fold cross-validation on the training set, avoiding optimistic bias from tuning."""
    data = DataFolder(spark, data_dir)
    return cross_validate_model(
        fit_feature_builder(data).labeled(repartition_if_small(data.train())), trees
    )


def compare_feature_sets(
    spark: SparkSession, data_dir: str, trees: TreeSettings = DEFAULT_TREES
) -> DataFrame:
    """Run an ablation study of the user features, the business features and the restaurant and shop means."""
    data = DataFolder(spark, data_dir)
    standard_features = fit_feature_builder(data).labeled(
        repartition_if_small(data.ratings())
    )
    table = materialize(
        with_kind_means_elsewhere(
            standard_features, data.train(), data.businesses()
        ).drop(*ID_COLUMNS)
    )
    return compare_features(
        table.filter("dataset = 'train'"),
        table.filter("dataset = 'val'"),
        FEATURE_SETS,
        trees,
    )


def model_feature_importance(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute each feature's split-gain and permutation importance."""
    data = DataFolder(spark, data_dir)
    features = fit_feature_builder(data)
    return feature_importance(
        load_or_fit(data, features, model_path), features.labeled(data.validation())
    )


def explain_model_predictions(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Decompose each validation prediction into a base value and one Shapley contribution per feature."""
    data = DataFolder(spark, data_dir)
    features = fit_feature_builder(data)
    explanations = explain_predictions(
        load_or_fit(data, features, model_path),
        features.attach(repartition_if_small(data.validation())),
    )
    return explanations.drop(*FEATURES)


def load_or_fit(
    data: DataFolder,
    features: FeatureBuilder,
    model_path: str | None,
    save_to: OutputFolder | None = None,
) -> RatingModel:
    """Load the model serving at ``model_path``. If no path is given, fit a default model and optionally save it."""
    if model_path is not None:
        return read_model(OutputFolder(data.spark, model_path))
    (table,) = materialize_feature_tables(features, data.train())
    model = RatingModel.fit(table)
    release(table)
    if save_to is not None and model.has_learned:
        with save_to.commit() as commit:
            add_model(commit, model, settings=asdict(DEFAULT_TREES))
    return model


def materialize_feature_tables(
    features: FeatureBuilder, *ratings: DataFrame
) -> list[DataFrame]:
    """Materialize the features and label of each ratings DataFrame for reuse across training iterations.

    Large inputs are joined one batch of users at a time, so only that batch's shuffle files are on disk.
    """

    def materialize_features(df: DataFrame) -> DataFrame:
        repartitioned = repartition_if_small(df)

        def build_batch(user_filter: Column) -> DataFrame:
            batch_builder = replace(features, users=features.users.filter(user_filter))
            return batch_builder.labeled(
                repartitioned.filter(user_filter), keys_from=repartitioned
            ).select(*FEATURES, LABEL)

        batches = map(
            build_batch, build_key_batch_filters(df, "user_id", features.businesses)
        )
        return materialize_parts(
            df.sparkSession, batches, None if is_small(df) else COMPACT_WRITE_OPTIONS
        )

    with sized_shuffles(*ratings, features.users, features.businesses):
        return map_concurrently(
            features.users.sparkSession, materialize_features, ratings
        )


def exclude_validation_pairs(events: DataFrame, validation: DataFrame) -> DataFrame:
    """Drop events whose user-business pair is in the validation set, to prevent leakage into training."""
    return skew_join(
        events.select(*ID_COLUMNS, "rating"),
        validation.select(*ID_COLUMNS).distinct(),
        ID_COLUMNS,
        "left_anti",
    )
