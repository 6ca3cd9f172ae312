"""End-to-end jobs that process a delivery of raw text files in resumable stages."""

import logging
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.blending import CF_WEIGHT
from ratingflow.functions.statistics import rmse
from ratingflow.models.boosting import DEFAULT_TREES, RatingModel, TreeSettings
from ratingflow.models.store import add_model, read_model
from ratingflow.operators.blend_evaluation import overall_errors
from ratingflow.operators.features import LABEL, FeatureBuilder
from ratingflow.operators.hybrid import with_hybrid_prediction
from ratingflow.operators.neighbors import CollaborativeFilter
from ratingflow.operators.ratings import ID_COLUMNS
from ratingflow.operators.similarity import (
    DEFAULT_FILTER,
    FilterSettings,
    pearson_similarities,
)
from ratingflow.operators.similarity_state import (
    update_similarities,
    initialize_similarities,
)
from ratingflow.plans.features import write_feature_tables
from ratingflow.scaling.threads import run_concurrently, map_concurrently
from ratingflow.sources.data_folder import TEXT_FILES, DataFolder
from ratingflow.sources.ledger import NewFiles, with_unique_line_ids
from ratingflow.sources.output_folder import Commit, OutputFolder
from ratingflow.sources.profile_files import parse_businesses, parse_users
from ratingflow.sources.rating_files import ALL_FILES, RatingFiles, parse_ratings

log = logging.getLogger(__name__)

Stages = dict[str, Callable[[Commit], object]]

NUMBERED_FILES = RatingFiles(
    train_files=("train-*.csv",), validation_files=("val-*.csv",)
)


def features_from_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: RatingFiles = ALL_FILES,
) -> DataFrame:
    """Write ``train_features`` and ``val_features`` directly from rating CSV and profile JSON Lines files.

    Invalid lines are written to ``rejected_rating_lines``, ``rejected_business_lines`` and ``rejected_user_lines``.
    """
    data = DataFolder(spark, data_dir)
    folder = OutputFolder(spark, output_dir)
    run_stages(
        folder,
        repr((data.fingerprint(*TEXT_FILES), files)),
        _build_feature_stages(data, files),
    )
    return folder.read("train_features").union(folder.read("val_features"))


def hybrid_from_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: RatingFiles = ALL_FILES,
    cf_weight: float = CF_WEIGHT,
    settings: FilterSettings = DEFAULT_FILTER,
    trees: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Load a delivery, fit both predictors on it, and write ``hybrid_predictions`` and their ``errors``.

    A rerun with the same files and settings resumes after the last completed stage.
    """
    data = DataFolder(spark, data_dir)
    folder = OutputFolder(spark, output_dir)

    def compute_similarities(commit: Commit) -> None:
        commit.replace(
            "similarities",
            pearson_similarities(_read_training_ratings(commit), settings),
        )

    def fit_model(commit: Commit) -> None:
        if (model := RatingModel.fit(commit.read("train_features"), trees)).has_learned:
            add_model(commit, model, settings=asdict(trees))

    def predict(commit: Commit) -> None:
        train = _read_training_ratings(commit)
        validation = commit.read("val_features").withColumnRenamed(LABEL, "rating")
        cf = CollaborativeFilter.fit(train, settings, commit.read("similarities"))
        model = (
            RatingModel.fit(commit.read("train_features"), trees)
            if train.isEmpty()
            else read_model(folder)
        )
        blended = with_hybrid_prediction(model.score(cf.predict(validation)), cf_weight)
        columns = [
            "line_id",
            *ID_COLUMNS,
            "rating",
            "cf_pred",
            "cf_source",
            "model_pred",
            "hybrid_pred",
        ]
        commit.replace(
            "errors",
            overall_errors(
                commit.replace("hybrid_predictions", blended.select(*columns)), train
            ),
        )

    stages = {
        **_build_feature_stages(data, files),
        "similarities": compute_similarities,
        "model": fit_model,
        "predictions": predict,
    }
    run_stages(
        folder,
        repr((data.fingerprint(*TEXT_FILES), files, cf_weight, settings, trees)),
        stages,
    )
    log.info(
        "Errors on the delivered validation ratings: %s",
        folder.read("errors").first().asDict(),
    )
    return folder.read("hybrid_predictions")


def score_named_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_dir: str | None = None,
    files: RatingFiles = NUMBERED_FILES,
    settings: FilterSettings = DEFAULT_FILTER,
) -> DataFrame:
    """Incrementally ingest the files matching ``files`` and write ``cf_predictions`` from the updated tables.

    The first run initializes ``train_ratings`` and ``similarities`` from the stored ratings using ``settings``.
    Each new training file is applied to them once, and each new validation file is appended to ``val_ratings``.
    All validation ratings ingested so far are scored, and their RMSE is written to ``errors``. Invalid lines
    are written to ``rejected_rating_lines``, and unmatched files are listed in ``left_out_files``. Files are
    read from ``delivery_dir``, which defaults to ``data_dir``.
    """
    folder = OutputFolder(spark, output_dir)
    lines = DataFolder(spark, delivery_dir or data_dir).table("rating_lines")
    new_files = NewFiles.among(
        lines.filter(files.dataset().isNotNull()), folder, "loaded_files"
    )
    parsed = parse_ratings(new_files.lines, files).stored()
    train = parsed.accepted().filter("dataset = 'train'").select(*ID_COLUMNS, "rating")
    validation = parsed.accepted().filter("dataset = 'val'").drop("dataset")

    def ingest_training_ratings() -> None:
        if not commit.has("train_ratings"):
            all_train = DataFolder(spark, data_dir).train().unionByName(train)
            initialize_similarities(
                commit, commit.append("train_ratings", all_train), settings
            )
        elif not train.isEmpty():
            update_similarities(commit, commit.append("train_ratings", train))

    with folder.commit() as commit:
        run_concurrently(
            spark,
            ingest_training_ratings,
            lambda: commit.append(
                "val_ratings", with_unique_line_ids(validation, folder, ["val_ratings"])
            ),
            lambda: commit.append("rejected_rating_lines", parsed.rejected()),
            lambda: commit.append("loaded_files", new_files.entries),
            lambda: commit.replace("left_out_files", files.left_out(lines)),
        )
    if unmatched_files := folder.read("left_out_files").take(10):
        log.warning("Files are left out, among them: %s", dict(unmatched_files))

    initial_settings = FilterSettings(**folder.notes["filter_settings"])
    cf = CollaborativeFilter.fit(
        folder.read("train_ratings"), initial_settings, folder.read("similarities")
    )
    all_validation = folder.read("val_ratings")
    with folder.commit() as commit:
        predictions = commit.replace(
            "cf_predictions", cf.for_users_of(all_validation).predict(all_validation)
        )
        commit.replace(
            "errors",
            predictions.agg(
                F.count("*").alias("n_ratings"), rmse("cf_pred").alias("cf_rmse")
            ),
        )
    log.info(
        "Errors on the delivered validation ratings: %s",
        folder.read("errors").first().asDict(),
    )
    return predictions


def run_stages(folder: OutputFolder, run_key: str, stages: Stages) -> None:
    """Run the stages in order with one commit per stage, skipping those completed under the same ``run_key``."""
    for name, stage in stages.items():
        progress = folder.notes.get("progress", {})
        finished = progress["finished"] if progress.get("key") == run_key else []
        if name in finished:
            log.info("Stage %s is already finished", name)
            continue
        with folder.commit() as commit:
            stage(commit)
            commit.notes["progress"] = {"key": run_key, "finished": [*finished, name]}


def _build_feature_stages(data: DataFolder, files: RatingFiles) -> Stages:
    parsers = {
        "rating": lambda lines: parse_ratings(lines, files),
        "business": parse_businesses,
        "user": parse_users,
    }

    def load(commit: Commit) -> None:
        def load_source(source: str) -> None:
            parsed = parsers[source](data.table(f"{source}_lines")).stored()
            commit.replace_all(
                **{
                    f"accepted_{source}_lines": parsed.accepted(),
                    f"rejected_{source}_lines": parsed.rejected(),
                }
            )

        map_concurrently(data.spark, load_source, parsers)

    def build_features(commit: Commit) -> None:
        ratings = commit.read("accepted_rating_lines").drop("file_name")
        features = FeatureBuilder.fit(
            ratings,
            commit.read("accepted_user_lines"),
            commit.read("accepted_business_lines"),
        )
        write_feature_tables(commit, features, ratings)

    return {"load": load, "features": build_features}


def _read_training_ratings(commit: Commit) -> DataFrame:
    return (
        commit.read("accepted_rating_lines")
        .filter("dataset = 'train'")
        .select(*ID_COLUMNS, "rating")
    )
