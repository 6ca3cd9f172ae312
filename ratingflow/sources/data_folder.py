"""Read job inputs from Parquet tables, tables published by an ingestion job, or CSV and JSON Lines files."""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from ratingflow.filesystem import Location, escape_glob
from ratingflow.operators.ratings import unusable_rows, get_valid_ratings
from ratingflow.scaling.scratch import materialize
from ratingflow.sources import schemas
from ratingflow.sources.output_folder import OutputFolder
from ratingflow.sources.profile_files import parse_businesses, parse_users
from ratingflow.sources.rating_files import RatingFiles, classify_lines
from ratingflow.sources.text_lines import read_lines

log = logging.getLogger(__name__)

# Glob patterns of the fallback text files for each raw-line table.
TEXT_FILES = {
    "rating_lines": "*.{csv,csv.gz,csv.bz2}",
    "business_lines": "business*.json*",
    "user_lines": "user*.json*",
}
# Training and validation files may share a prefix, as in "city_train.csv" and "city_val.csv".
STORED_FILES = RatingFiles(
    train_files=("train*", "*_train.csv*"), validation_files=("val*", "*_val.csv*")
)

_PROFILE_PARSERS = {"business_profiles": parse_businesses, "user_profiles": parse_users}


class DataFolder:
    """A folder of inputs. ``NAME.parquet`` (file or directory) takes precedence over published tables and text files.

    ``files`` specifies the fallback CSV files for the rating tables. A job may be passed a ``DataFolder``
    instead of a path, in which case it uses that folder's path and ``files``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: "str | DataFolder",
        files: RatingFiles = STORED_FILES,
    ):
        if isinstance(path, DataFolder):
            path, files = path.path, path.files
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.files = files
        self._tables: dict[str, DataFrame] = {}
        self._usable: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a table listed in ``schemas.TABLE_SCHEMAS``, without cleaning it."""
        if name not in self._tables:
            path = f"{self.path}/{name}.parquet"
            if Location(self.spark, path).exists():
                self._tables[name] = self.spark.read.schema(
                    schemas.TABLE_SCHEMAS[name]
                ).parquet(path)
            elif (published := self._published(name)) is not None:
                self._tables[name] = published
            else:
                self._tables[name] = self._from_text(name)
        return self._tables[name]

    def train(self) -> DataFrame:
        """Return the valid training ratings: ``user_id``, ``business_id`` and ``rating``."""
        return self._usable_rows("ratings_train")

    def validation(self) -> DataFrame:
        """Return the valid ratings from the validation set."""
        return self._usable_rows("ratings_val")

    def rating_rows(self) -> DataFrame:
        """Return the union of both rating inputs, with a ``dataset`` column of 'train' or 'val'."""
        train = self.table("ratings_train").selectExpr("'train' AS dataset", "*")
        return train.union(self.table("ratings_val").selectExpr("'val'", "*"))

    def ratings(self) -> DataFrame:
        """Return the valid ratings from both datasets."""
        return get_valid_ratings(self.rating_rows())

    def unusable_ratings(self) -> DataFrame:
        """Return the invalid rows from both datasets, with a rejection ``reason``."""
        return unusable_rows(self.rating_rows())

    def businesses(self) -> DataFrame:
        return self.table("business_profiles")

    def users(self) -> DataFrame:
        return self.table("user_profiles")

    def events(self) -> DataFrame:
        """Return the valid rating events received so far, deduplicated."""
        return self._usable_rows("rating_events").distinct()

    def feed(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read ``rating_events`` or ``score_requests`` as a streaming file source."""
        reader = self.spark.readStream.schema(schemas.TABLE_SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = f"{self.path}/{name}.parquet"
        # The streaming file source accepts a directory or a glob pattern, but not the path of a single file.
        return reader.parquet(
            f"{self.path}/{{{name}.parquet}}"
            if Location(self.spark, path).is_file()
            else path
        )

    def fingerprint(self, *names: str) -> str:
        """Return a hash that changes with the named tables or any text file, to distinguish reruns from new data."""
        patterns = [*(f"{name}.parquet" for name in names), *TEXT_FILES.values()]
        if OutputFolder(self.spark, self.path).has("ratings"):
            patterns += ["ratings", *_PROFILE_PARSERS]
        file_metadata = [
            Location(self.spark, f"{self.path}/{pattern}").stamps()
            for pattern in patterns
        ]
        return hashlib.sha256(repr(file_metadata).encode()).hexdigest()

    def _usable_rows(self, name: str) -> DataFrame:
        """Return a table's valid rows. The DataFrame is memoized so that its hot keys are counted only once."""
        if name not in self._usable:
            self._usable[name] = get_valid_ratings(self.table(name))
        return self._usable[name]

    def _published(self, name: str) -> DataFrame | None:
        folder = OutputFolder(self.spark, self.path)
        if name in ("ratings_train", "ratings_val") and folder.has("ratings"):
            ratings = folder.read("ratings").filter(
                f"dataset = '{name.removeprefix('ratings_')}'"
            )
            return ratings.selectExpr(
                "user_id", "business_id", "string(rating) AS stars"
            )
        return folder.read(name) if folder.has(name) else None

    def _from_text(self, name: str) -> DataFrame:
        if name in ("ratings_train", "ratings_val"):
            if unmatched := self.files.left_out(self.table("rating_lines")).take(10):
                log.warning(
                    "These files are neither training nor validation, and are left out: %s",
                    dict(unmatched),
                )
            lines = classify_lines(self.table("rating_lines"), self.files)
            predicate = (
                f"verdict <> 'header' AND dataset = '{name.removeprefix('ratings_')}'"
            )
            return materialize(
                lines.filter(predicate).select("user_id", "business_id", "stars")
            )
        if name in _PROFILE_PARSERS:
            parsed = _PROFILE_PARSERS[name](
                self.table(name.replace("profiles", "lines"))
            ).stored()
            if n_rejected := parsed.rejected().count():
                log.warning(
                    "%d lines are left out of %s; validate_profile_files lists them",
                    n_rejected,
                    name,
                )
            return parsed.accepted()
        if name in TEXT_FILES and (
            files := Location(
                self.spark, f"{self.path}/{TEXT_FILES[name]}"
            ).matching_names()
        ):
            return read_lines(
                self.spark, *(f"{self.path}/{escape_glob(file)}" for file in files)
            )
        fallback_hint = (
            f" and no files {TEXT_FILES[name]}" if name in TEXT_FILES else ""
        )
        raise FileNotFoundError(f"{self.path} has no {name}.parquet{fallback_hint}")
