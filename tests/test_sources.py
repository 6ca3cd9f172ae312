"""Tests for reading and parsing source files. The malformed lines are synthetic."""

import gzip
import json
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingflow.plans import features_sql, loading_sql
from ratingflow.plans.features import build_feature_tables
from ratingflow.plans.loading import (
    load_business_profiles,
    load_rating_files,
    load_user_profiles,
)
from ratingflow.sources.data_folder import DataFolder
from ratingflow.sources.output_folder import OutputFolder
from ratingflow.sources.profile_files import parse_businesses, parse_users
from ratingflow.sources.rating_files import RatingFiles, parse_ratings
from ratingflow.sources.text_lines import RejectedLineError
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)
from tests.samples import create_input_df, write_tables


def businesses(spark, *lines: str):
    return parse_businesses(create_input_df(spark, "business_lines", enumerate(lines)))


def test_parse_ratings_splits_accepted_and_rejected_lines(spark):
    lines = [
        "a,b,1st",
        "u,b,4.9",
        "u,b,10,extra,",
        "a,b,1st",
        ',"b, 3',
        ",,0",
        "u,b",
        "",
        "u,b,",
        "u;b;3",
        '"u","b",2',
    ]
    rows = [(i, "train.csv", line) for i, line in enumerate(lines)] + [
        (20, "val.csv", "other"),
        (21, "val.csv", "a,b,1st"),
    ]
    parsed = parse_ratings(create_input_df(spark, "rating_lines", rows))
    assert_same_rows(
        parsed.accepted().drop("line_id", "file_name"),
        [
            ("train", "u", "b", 4),
            ("train", "u", "b", 1),
            ("train", "", "", 0),
            ("train", '"u"', '"b"', 2),
            ("val", "a", "b", 1),
        ],
    )
    assert_same_rows(
        parsed.rejected().select("line_id", "reason"),
        [
            (4, "bad_rating"),
            (6, "short"),
            (7, "short"),
            (8, "bad_rating"),
            (9, "short"),
        ],
    )


def test_line_must_be_single_valid_json_object_with_id(spark):
    valid = '{"business_id":"b"}'
    malformed = [
        "",
        " ",
        "null",
        "[]",
        "3",
        '"b"',
        f"[{valid}]",
        valid[:-1],
        valid[:-2],
        "{'business_id':'b'}",
    ]
    malformed += [
        valid + suffix
        for suffix in (" x", valid, f",{valid}", "]", "}", ",", ',{"last":true}]')
    ]
    malformed += [
        f'{{"business_id":"b","other":{value}}}'
        for value in ("NaN", "01", "1,", '"\\q"', '"\t"', "tru")
    ]
    without_id = [
        "{}",
        '{"business_id":7}',
        '{"business_id":null}',
        '{"BUSINESS_ID":"b"}',
        '{"business_id":["b"]}',
    ]
    parsed = businesses(spark, *malformed, *without_id, f" \t{valid}\r ")
    expected = [(line, "malformed") for line in malformed] + [
        (line, "no_id") for line in without_id
    ]
    assert_same_rows(parsed.rejected().drop("line_id"), expected)


def test_type_mismatch_nulls_only_affected_field(spark):
    cases = {
        '"stars":"4.0","review_count":1.0,"is_open":1': (None, None, 1, None),
        '"stars":4,"review_count":1e2,"is_open":2147483648,"categories":7': (
            4.0,
            None,
            None,
            None,
        ),
        '"stars":"NaN","review_count":9223372036854775807,"is_open":true': (
            None,
            2**63 - 1,
            None,
            None,
        ),
        '"stars":{"x":{"y":1,"y":2},"is_open":5},"categories":"_\\u00e9\\\\"': (
            None,
            None,
            None,
            "_é\\",
        ),
        '"stars":1,"stars":"x","is_open":"x","is_open":-0,"c\\u0061tegories":""': (
            None,
            None,
            0,
            "",
        ),
    }
    parsed = businesses(spark, *(f'{{{fields},"business_id":"b"}}' for fields in cases))
    assert_same_rows(
        parsed.accepted().drop("business_id", "attributes"),
        [(i, *row) for i, row in enumerate(cases.values())],
    )


def test_attributes_are_parsed_as_string_map(spark):
    cases = {
        '{"a":"x \\"y\\"","b":2,"c":2.0,"d":true,"e":null}': {
            "a": 'x "y"',
            "b": "2",
            "c": "2.0",
            "d": "true",
            "e": None,
        },
        '{"a": {"k": ["v", 1]}, "_b": "_"}': {"a": '{"k":["v",1]}', "_b": "_"},
        '{"a":1,"b":2,"a":3}': {"a": "3", "b": "2"},
        "{}": {},
        '"{\\"a\\":1}"': None,
        '[{"a":1}]': None,
        '{"a":1},"attributes":4': None,
    }
    parsed = businesses(
        spark, *(f'{{"business_id":"b","attributes":{value}}}' for value in cases)
    )
    assert [
        row.attributes for row in parsed.accepted().orderBy("line_id").collect()
    ] == list(cases.values())


def test_oversized_unused_fields_are_skipped(spark):
    line = json.dumps(
        {"friends": 'a"\\é' * 200_000, "serial": 10**2000, "user_id": "u", "fans": 3}
    )
    assert collect_rows(
        parse_users(create_input_df(spark, "user_lines", [(1, line)]))
        .accepted()
        .select("user_id", "fans")
    ) == [("u", 3)]


def test_long_keys_and_deeply_nested_values_are_accepted(spark):
    key = "k\\u00e9" * 40_000
    nested = "[" * 5000 + "]" * 5000
    members = [
        f'"{key}" :1',
        f'"other":{nested}',
        f'"stars":{nested}',
        f'"attributes":{{"{key}":2,"a":1}}',
    ]
    members.append(f'"attributes":{{"b":{nested}}}')
    lines = [
        f'{{{member},"business_id":"{key}"}}' for member in (*members, f'"{key}\\q":1')
    ]
    accepted = (
        businesses(spark, *lines)
        .accepted()
        .selectExpr("line_id", "length(business_id)", "attributes.a")
    )
    assert_same_rows(accepted, [(i, 80_000, "1" if i == 3 else None) for i in range(5)])


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.text(), children, max_size=2),
    max_leaves=3,
)
USERS = st.fixed_dictionaries(
    {"user_id": st.text() | JSON_VALUES},
    optional=dict.fromkeys(["average_stars", "fans", "name"], JSON_VALUES),
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(USERS, st.booleans()), min_size=25, max_size=40))
def test_parse_users_matches_python_json_semantics(spark, users):
    lines = [json.dumps(user, ensure_ascii=escaped) for user, escaped in users]
    expected = [
        (
            i,
            user["user_id"],
            (
                float(user["average_stars"])
                if type(user.get("average_stars")) in (int, float)
                else None
            ),
            (
                user["fans"]
                if type(user.get("fans")) is int and -(2**63) <= user["fans"] < 2**63
                else None
            ),
        )
        for i, (user, _) in enumerate(users)
        if isinstance(user["user_id"], str)
    ]
    accepted = parse_users(
        create_input_df(spark, "user_lines", enumerate(lines))
    ).accepted()
    assert_same_rows(
        accepted.select("line_id", "user_id", "average_stars", "fans"), expected
    )


def test_line_ids_are_sequential_across_splits_and_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines = [f"line {i}" * (i % 3) for i in range(300)]
    (tmp_path / "a +[1]%.csv").write_text("\r\n".join(lines))
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"first\nsecond\n"))
    expected = [("a +[1]%.csv", line) for line in lines] + [
        ("b.csv.gz", "first"),
        ("b.csv.gz", "second"),
    ]
    assert_same_rows(
        DataFolder(session, tmp_path).table("rating_lines"),
        [(i, *row) for i, row in enumerate(expected, 1)],
    )


def test_loading_text_files_matches_loading_tables(spark, small_data, tmp_path):
    lines_by_file = defaultdict(list)
    for table, file_name_expr in (
        ("rating_lines", "file_name"),
        ("business_lines", "'business.json'"),
        ("user_lines", "'user.json'"),
    ):
        for file_name, line in fetch_sql_rows(
            f"SELECT {file_name_expr}, raw_line FROM {table} ORDER BY line_id",
            small_data,
        ):
            lines_by_file[file_name].append(f"{line}\n")
    for file_name, lines in lines_by_file.items():
        (tmp_path / file_name).write_text("".join(lines))
    for job, sql in (
        (load_rating_files, loading_sql.LOADED_RATINGS),
        (load_business_profiles, loading_sql.LOADED_BUSINESSES),
        (load_user_profiles, loading_sql.LOADED_USERS),
    ):
        assert_matches_sql(
            job(spark, tmp_path).drop("line_id"),
            f"SELECT * EXCLUDE (line_id) FROM ({sql})",
            small_data,
        )


def test_input_tables_can_be_read_from_csv_and_json_lines(spark, small_data, tmp_path):
    export_queries = {
        "town_train.csv": f"SELECT concat_ws(',', user_id, business_id, rating) FROM ({loading_sql.TRAIN})",
        "town_val.csv": f"SELECT concat_ws(',', user_id, business_id, rating) FROM ({loading_sql.VALIDATION})",
        "business.json": "SELECT to_json(p) FROM business_profiles p ORDER BY line_id",
        "user.json": "SELECT to_json(p) FROM user_profiles p ORDER BY line_id",
    }
    for file_name, sql in export_queries.items():
        (tmp_path / file_name).write_text(
            "\n".join(
                [
                    "user,business,stars",
                    *(line for (line,) in fetch_sql_rows(sql, small_data)),
                    "cut",
                ]
            )
        )
    assert_matches_sql(
        build_feature_tables(spark, tmp_path, tmp_path / "out"),
        features_sql.FEATURE_TABLES,
        small_data,
    )
    metadata = OutputFolder(spark, tmp_path / "out").notes
    assert metadata["set_aside"] == {"unusable_rows": {"no_business_id": 2}}
    assert (
        len(metadata["features"]) == 14
        and metadata["label"] not in metadata["features"]
    )


@pytest.mark.parametrize(
    "job", [load_rating_files, load_business_profiles, load_user_profiles]
)
def test_strict_load_raises_on_rejected_lines_and_publishes_nothing(
    spark, skewed_data, tmp_path, job
):
    with pytest.raises(RejectedLineError, match="line_id"):
        job(spark, skewed_data, tmp_path, strict=True)
    assert OutputFolder(spark, tmp_path).names() == []


def test_reloading_file_is_idempotent(spark, tmp_path):
    write_tables(
        tmp_path,
        rating_lines=[
            (1, "train-0.csv", "header"),
            (2, "train-0.csv", "u,b,3"),
            (3, "train-0.csv", "cut"),
        ],
    )
    load_rating_files(spark, tmp_path, tmp_path / "out")
    write_tables(
        tmp_path, rating_lines=[(4, "val-1.csv", "header"), (5, "val-1.csv", "u,b,4")]
    )
    assert_same_rows(
        load_rating_files(spark, tmp_path, tmp_path / "out").select(
            "dataset", "rating"
        ),
        [("train", 3), ("val", 4)],
    )
    assert collect_rows(
        OutputFolder(spark, tmp_path / "out").read("rejected_rating_lines")
    ) == [(3, "train-0.csv", "cut", "short")]


def test_overwritten_file_loads_once_with_unique_line_ids(spark, tmp_path):
    batches = [
        {"train-0.csv": "1 2", "val-0.csv": "3 4"},
        {"train-1.csv": "5 x 6"},
        {"train-0.csv": "1 7"},
        {},
    ]
    for batch in batches:
        for file_name, stars in batch.items():
            (tmp_path / file_name).write_text("\nu,b,".join(["header", *stars.split()]))
        loaded = load_rating_files(spark, tmp_path, tmp_path / "out").collect()
    assert sorted(row.rating for row in loaded) == [1, 1, 2, 3, 4, 5, 6, 7]
    assert len({row.line_id for row in loaded}) == len(loaded)


def test_reads_only_rating_files_matching_dataset_patterns(spark, tmp_path, caplog):
    for stars, file_name in enumerate(
        ["city_train.csv", "city_val.csv", "city_test.csv", "cityXtest.csv"]
    ):
        (tmp_path / file_name).write_text(f"header\nu,b,{stars}")
    assert_same_rows(
        DataFolder(spark, tmp_path).ratings().select("dataset", "rating"),
        [("train", 0), ("val", 1)],
    )
    assert "city_test.csv" in caplog.text
    custom_source = DataFolder(
        spark,
        tmp_path,
        RatingFiles(("city_t*",), ("city_test.csv", "city.test.csv", "CITY*")),
    )
    assert_same_rows(
        DataFolder(spark, custom_source).ratings().select("dataset", "rating"),
        [("train", 0), ("val", 2)],
    )


def test_missing_input_error_includes_input_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="user"):
        DataFolder(spark, tmp_path).users()
