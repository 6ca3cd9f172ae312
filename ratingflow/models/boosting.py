"""Gradient-boosted regression trees with squared loss, using distributed training and MLlib scoring."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame

from ratingflow.functions.binned_rows import MAX_BINS
from ratingflow.functions.statistics import rmse
from ratingflow.models.binned_boosting import MAX_DEPTH, fit_binned_gbt
from ratingflow.operators.features import FEATURES, LABEL
from ratingflow.scaling.scratch import get_checkpoint_root
from ratingflow.scaling.sizing import create_small_df

log = logging.getLogger(__name__)

VECTOR_COLUMN = "feature_vector"
MAX_CACHED_ROWS = 1_000_000
TREES_PER_CHECKPOINT = 20
MIDDLE_RATING = 3.0


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for one training run. The defaults give a small model; ``tuning`` searches for better ones.

    MLlib has no L1 or L2 regularization on leaves, and applies ``column_share`` sampling per node, not per tree.
    """

    column_share: float = 1.0
    row_share: float = 1.0
    learning_rate: float = 0.5
    max_depth: int = 4
    min_leaf_rows: int = 30
    n_trees: int = 10
    seed: int = 0

    def estimator(self) -> GBTRegressor:
        # MLlib fits each tree to twice the residual, so stepSize is half the conventional learning rate.
        return GBTRegressor(
            featuresCol=VECTOR_COLUMN,
            labelCol=LABEL,
            predictionCol="model_pred",
            lossType="squared",
            featureSubsetStrategy=repr(float(self.column_share)),
            subsamplingRate=self.row_share,
            stepSize=self.learning_rate / 2,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxIter=self.n_trees,
            maxBins=MAX_BINS,
            checkpointInterval=TREES_PER_CHECKPOINT,
            seed=self.seed,
        )


DEFAULT_TREES = TreeSettings()


def with_feature_vector(
    table: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Assemble the features, in order and excluding the label, into a vector column."""
    return VectorAssembler(inputCols=list(features), outputCol=VECTOR_COLUMN).transform(
        table
    )


@dataclass(frozen=True)
class RatingModel:
    """A fitted GBT model and its ordered input features."""

    trees: GBTRegressionModel
    features: tuple[str, ...]
    has_learned: bool = True

    @classmethod
    def fit(
        cls,
        table: DataFrame,
        settings: TreeSettings = DEFAULT_TREES,
        features: Sequence[str] = FEATURES,
    ) -> "RatingModel":
        """Train on all rows of a feature table. Materialize the table first, since it is scanned several times.

        MLlib caches hundreds of bytes per row, so large tables use the same algorithm on compact binned blocks.
        Long runs checkpoint to the cluster's shared directory. An empty table produces a fallback model
        that always predicts the midpoint of the rating scale and is never saved.
        """
        get_checkpoint_root(table.sparkSession)
        train = table.select(*features, LABEL)
        n_rows = train.count()
        if n_rows > MAX_CACHED_ROWS and settings.max_depth <= MAX_DEPTH:
            return cls(fit_binned_gbt(train, settings.estimator()), tuple(features))
        has_rows = n_rows > 0
        if not has_rows:
            log.warning(
                "No training rows: the model will always predict %s", MIDDLE_RATING
            )
            schema = ", ".join(f"{name} double" for name in train.columns)
            train = create_small_df(
                table.sparkSession, [[0.0] * len(features) + [MIDDLE_RATING]], schema
            )
        return cls(
            settings.estimator().fit(with_feature_vector(train, features)),
            tuple(features),
            has_rows,
        )

    def score(self, table: DataFrame) -> DataFrame:
        """Add a ``model_pred`` column with unrounded, unclipped predictions."""
        return self.trees.transform(with_feature_vector(table, self.features)).drop(
            VECTOR_COLUMN
        )

    def rmse(self, table: DataFrame) -> float | None:
        """Return the RMSE on a feature table, or None if it is empty."""
        return self.score(table).agg(rmse("model_pred", LABEL)).first()[0]

    def rmse_by_tree_count(self, table: DataFrame) -> list[float]:
        """Return the RMSE after each boosting iteration, computed in a single pass over the table."""
        losses = self.trees.evaluateEachIteration(
            with_feature_vector(table, self.features), "squared"
        )
        return [loss**0.5 for loss in losses]
