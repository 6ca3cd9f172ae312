"""Small test datasets. All IDs, profiles and malformed lines are synthetic."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ratingflow.models.boosting import TreeSettings
from ratingflow.scaling.sizing import create_small_df
from ratingflow.sources.schemas import TABLE_SCHEMAS

START = datetime(2025, 3, 3)
FEW_TREES = TreeSettings(n_trees=2)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "map": pa.map_(pa.string(), pa.string()),
}


def timestamp_at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def create_ratings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(
        spark, rows, "user_id string, business_id string, rating int"
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return create_small_df(spark, rows, TABLE_SCHEMAS[table_name])


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Append one Parquet file to each named input table. Files appear atomically, as streaming sources require."""
    for name, rows in tables.items():
        fields = (
            field.split()
            for field in TABLE_SCHEMAS[name].replace("<string, string>", "").split(",")
        )
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        temp_path = data_dir / f"{name}.parquet" / "_unfinished"
        pq.write_table(table, temp_path)
        temp_path.rename(temp_path.with_name(f"{uuid4().hex}.parquet"))
    return str(data_dir)


def generate_skewed_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all nine input tables with edge-case rows and hot keys: one user, one business and one pair."""
    rng = random.Random(seed)
    users = [f"u{i}" for i in range(150)] + ["", " u1", "U1", "ü", "\U0001f600", "￮"]
    businesses = [f"b{i}" for i in range(36)] + ["", "B1", "\U0001f600", "￮"]

    def generate_ratings(n: int, n_cold_start: int = 0) -> list[tuple]:
        rows = []
        for _ in range(n):
            user = 0 if rng.random() < 0.33 else int(rng.random() ** 1.5 * len(users))
            business = 0 if rng.random() < 0.33 else rng.randrange(len(businesses))
            business %= 6 if user == 0 and rng.random() < 0.9 else len(businesses)
            stars = (
                1 + user % 3 + (user + business) % 2 + (user > 0 and rng.random() < 0.5)
            )
            rows.append((users[user], businesses[business], f"{stars}.0"))
        rows += [
            (f"new{i % 3}", rng.choice([*businesses, "unrated0"]), "4")
            for i in range(n_cold_start)
        ]
        rows += [
            (rng.choice(users), f"unrated{i % 2}", "2") for i in range(n_cold_start)
        ]
        rows += [
            (None, "b1", "3"),
            ("u1", None, "3"),
            ("zero", "b1", "0.0"),
            ("u2", "b2", "10"),
            ("u2", "b3", "9.9"),
        ]
        return rows + [
            ("u3", "b3", stars) for stars in (None, "", " 4", "-1", "n/a", "٣")
        ]

    def generate_business_profile(business_id: str | None) -> tuple:
        categories = [
            "Restaurants",
            " restaurants ",
            "WORKSHOPS",
            "Cafés",
            "CAFÉS",
            "Food",
            "Bars",
            "Care",
            "",
        ]
        attributes = {
            "RestaurantsAttire": rng.choice(
                ["casual", "formal", "dressy", "Casual", None]
            ),
            "RestaurantsPriceRange2": rng.choice(
                ["1", " 3", "+2", "2.5", "None", "2\n", "1234567890", None]
            ),
        }
        return (
            business_id,
            rng.choice([2.5, 3.0, 4.5, None]),
            rng.choice([5, 80, None]),
            rng.choice([1, 1, 1, 0, 2, None]),
            ",".join(rng.sample(categories, rng.randrange(5))) or None,
            rng.choice([attributes, attributes, {}, None]),
        )

    def generate_user_profile(user_id: str | None) -> tuple:
        return (
            user_id,
            rng.choice([2.1, 3.3, 4.7, None]),
            *(rng.choice([0, 3, 250, None]) for _ in range(5)),
        )

    def add_row_ids(rows: Iterable[tuple]) -> list[tuple]:
        return [(2 * index, *row) for index, row in enumerate(rows)]

    def generate_json_lines(fields: str, rows: Iterable[tuple]) -> list[tuple]:
        lines = [
            json.dumps(dict(zip(fields.split(), row, strict=True))) for row in rows
        ]
        return add_row_ids(
            (line,)
            for line in [
                *lines,
                "",
                "null",
                "[]",
                "plain text",
                lines[0][:-5],
                f"  {lines[1]} ",
            ]
        )

    def generate_events() -> Iterable[tuple]:
        for index, row in enumerate(
            generate_ratings(700, n_cold_start=6)
            + [(f"u{i}", "b2", "5") for i in range(40)]
        ):
            hour = rng.randrange(24 * 12) if index < 700 else 100 + rng.randrange(10)
            yield index * 37 % 1009, *row, (
                timestamp_at(hour) if index % 20 else None
            ), timestamp_at(hour + rng.choice([-1, 0, 0, 2, 24, 25]))

    def generate_csv_lines(file_name: str, n: int) -> list[tuple]:
        lines = [
            ",".join(field for field in row if field is not None)
            for row in generate_ratings(n, n_cold_start=2)
        ]
        return [
            (file_name, line)
            for line in [
                "user,place,1_to_5",
                *lines,
                "user,place,1_to_5",
                "",
                "u1,b1,5,extra",
            ]
        ]

    requests = [
        (i, *row[:2], timestamp_at(rng.randrange(24 * 12)))
        for i, row in enumerate(generate_ratings(300, n_cold_start=4))
    ]
    events = list(generate_events())
    unrated = [f"unrated{i}" for i in range(12)]
    return {
        "ratings_train": generate_ratings(9000),
        "ratings_val": generate_ratings(600, n_cold_start=10),
        "business_profiles": add_row_ids(
            [
                *map(
                    generate_business_profile,
                    [*businesses[:-3], *businesses[:6], *unrated, None],
                ),
                ("b7", float("nan"), 1, 1, "Food", None),
            ]
        ),
        "user_profiles": add_row_ids(
            [
                *map(generate_user_profile, [*users[5:], *users[:20], "idle", None]),
                ("u9", float("inf"), 1, 1, 1, 1, 1),
            ]
        ),
        "rating_lines": add_row_ids(
            generate_csv_lines("train-0.csv", 500)
            + generate_csv_lines("val-1.csv", 80)
            + generate_csv_lines("train-2.csv", 200)
        ),
        "business_lines": generate_json_lines(
            "business_id stars review_count is_open categories attributes",
            map(generate_business_profile, [*businesses[3:], "b5", "other", None]),
        ),
        "user_lines": generate_json_lines(
            "user_id average_stars review_count useful funny cool fans",
            map(generate_user_profile, [*users[:90], "u4", "other", None]),
        ),
        "rating_events": events + events[::9],
        "score_requests": requests + requests[::9],
    }
