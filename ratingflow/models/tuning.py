"""Resumable hyperparameter search for the tree model, evaluated on a given validation set.

Trials run in concurrent batches (waves). Early waves use random search (Bergstra and Bengio 2012); later
waves sample near the best settings so far. Sampling is seeded by trial id, so a resumed search runs the
same trials as an uninterrupted one.
"""

import logging
import math
import random
import threading
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from ratingflow.models.boosting import RatingModel, TreeSettings
from ratingflow.scaling.threads import map_concurrently
from ratingflow.sources.output_folder import OutputFolder

log = logging.getLogger(__name__)

WAVE_SIZE = 4
N_RANDOM_TRIALS = 20
N_PARENTS = 5
STEP_FRACTION = 0.2


@dataclass(frozen=True)
class SearchSpace:
    """Lower and upper bounds for each hyperparameter."""

    column_share: tuple[float, float] = (0.1, 1.0)
    row_share: tuple[float, float] = (0.1, 1.0)
    learning_rate: tuple[float, float] = (0.01, 0.3)
    max_depth: tuple[int, int] = (3, 10)
    min_leaf_rows: tuple[int, int] = (1, 300)
    n_trees: tuple[int, int] = (100, 500)

    def __post_init__(self):
        if any(not 0 < low <= high for low, high in asdict(self).values()):
            raise ValueError(f"Every range must be positive and ascending: {self}")

    def draw(
        self, rng: random.Random, near: TreeSettings | None = None
    ) -> TreeSettings:
        """Sample settings from the full search space, or from the neighborhood of ``near`` if given."""
        params = {}
        for name, (low, high) in asdict(self).items():
            if near is not None:
                center = getattr(near, name)
                radius = STEP_FRACTION * (high - low)
                low = max(low, center - radius)
                high = min(high, center + radius)
            is_integer = isinstance(getattr(TreeSettings, name), int)
            params[name] = (
                rng.randint(math.ceil(low), math.floor(high))
                if is_integer
                else rng.uniform(low, high)
            )
        return TreeSettings(**params, seed=rng.getrandbits(31))


FULL_SPACE = SearchSpace()


@dataclass(frozen=True)
class Trial:
    trial_id: int
    settings: TreeSettings
    rmse: float | None


def rank_trials(trials: Sequence[Trial]) -> list[Trial]:
    """Sort trials by ascending RMSE, breaking ties by trial id."""
    return sorted(
        trials,
        key=lambda trial: (
            math.inf if trial.rmse is None else trial.rmse,
            trial.trial_id,
        ),
    )


def propose_settings(
    trial_id: int, finished: Sequence[Trial], space: SearchSpace, seed: int
) -> TreeSettings:
    """Sample the settings for a trial, using only results from earlier waves."""
    rng = random.Random(f"{seed}/{trial_id}")
    if trial_id < N_RANDOM_TRIALS:
        return space.draw(rng)
    prior_trials = [
        trial
        for trial in finished
        if trial.trial_id // WAVE_SIZE < trial_id // WAVE_SIZE
    ]
    return space.draw(
        rng, near=rng.choice(rank_trials(prior_trials)[:N_PARENTS]).settings
    )


class TrialLog:
    """Completed trials of one search, persisted in an output folder. A different search key starts a new log."""

    def __init__(self, folder: OutputFolder, search_key: str):
        self._folder = folder
        self._search_key = search_key
        self._lock = threading.Lock()

    def trials(self) -> list[Trial]:
        search = self._folder.notes.get("search", {})
        records = search["trials"] if search.get("key") == self._search_key else []
        return [
            Trial(
                record["trial_id"], TreeSettings(**record["settings"]), record["rmse"]
            )
            for record in records
        ]

    def add(self, trial: Trial) -> None:
        with self._lock, self._folder.commit() as commit:
            trials = sorted([*self.trials(), trial], key=lambda t: t.trial_id)
            commit.notes["search"] = {
                "key": self._search_key,
                "trials": [asdict(t) for t in trials],
            }


def search_settings(
    train: DataFrame,
    validation: DataFrame,
    trial_log: TrialLog,
    n_trials: int = 100,
    space: SearchSpace = FULL_SPACE,
    seed: int = 0,
) -> list[Trial]:
    """Run each trial missing from the log as a distributed fit, and return all ``n_trials`` trials."""
    if n_trials < 2:
        raise ValueError("A search needs at least two trials")

    def run_trial(trial_id: int) -> None:
        settings = propose_settings(trial_id, trial_log.trials(), space, seed)
        trial = Trial(
            trial_id, settings, RatingModel.fit(train, settings).rmse(validation)
        )
        trial_log.add(trial)
        log.info("Finished %s", trial)

    logged_ids = {trial.trial_id for trial in trial_log.trials()}
    for start in range(0, n_trials, WAVE_SIZE):
        map_concurrently(
            train.sparkSession,
            run_trial,
            set(range(start, min(start + WAVE_SIZE, n_trials))) - logged_ids,
        )
    return trial_log.trials()[:n_trials]
