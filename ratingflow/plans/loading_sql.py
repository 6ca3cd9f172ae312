"""DuckDB SQL equivalents of the ``loading`` jobs, plus the cleaned inputs shared by other queries."""


def valid_ratings_sql(table: str) -> str:
    """Build SQL that selects the valid rows of a ratings table and parses ``stars`` into an integer ``rating``."""
    return f"""
        SELECT * EXCLUDE (stars), ascii(stars) - ascii('0') AS rating FROM {table}
        WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND regexp_matches(stars, '^[0-9]')"""


def latest_profiles_sql(table: str, key: str) -> str:
    """Build SQL that deduplicates profiles by ``key``, keeping the row with the highest ``line_id``."""
    return f"""
        SELECT * FROM {table} WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY line_id DESC) = 1"""


def _json_objects_sql(table: str) -> str:
    return f"""
        SELECT line_id, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS j
        FROM (SELECT line_id, try_cast(raw_line AS JSON) AS parsed FROM {table})"""


def _json_field_sql(name: str, sql_type: str) -> str:
    json_types = {
        "VARCHAR": "'VARCHAR'",
        "DOUBLE": "'DOUBLE', 'BIGINT', 'UBIGINT'",
    }.get(sql_type, "'BIGINT', 'UBIGINT'")
    value = f"try_cast(j ->> '$.{name}' AS {sql_type})"
    return f"CASE WHEN json_type(j, '$.{name}') IN ({json_types}) THEN {value} END AS {name}"


TRAIN = valid_ratings_sql("ratings_train")
VALIDATION = valid_ratings_sql("ratings_val")
RATINGS = f"SELECT 'train' AS dataset, * FROM ({TRAIN}) UNION ALL SELECT 'val', * FROM ({VALIDATION})"
EVENTS = f"SELECT DISTINCT * FROM ({valid_ratings_sql('rating_events')})"
IS_INTEGER_PRICE = "regexp_full_match(price_range, ' *[+-]?[0-9]{1,9} *')"

STORED_BUSINESSES = """
    SELECT * EXCLUDE (attributes), attributes['RestaurantsAttire'] AS attire,
           attributes['RestaurantsPriceRange2'] AS price_range
    FROM business_profiles"""

BUSINESS_CATEGORIES = f"""
    SELECT DISTINCT business_id, is_open, trim(lower(piece), ' ') AS category
    FROM (SELECT *, unnest(string_split(categories, ',')) AS piece FROM ({latest_profiles_sql("business_profiles", "business_id")}))
    WHERE trim(piece, ' ') <> ''"""

_RATING_FIELDS = """
    SELECT *, string_split(raw_line, ',') AS fields,
           raw_line = first_value(raw_line) OVER (PARTITION BY file_name ORDER BY line_id) AS is_header,
           coalesce(regexp_matches(string_split(raw_line, ',')[3], '^[0-9]'), false) AS has_rating
    FROM rating_lines"""

LOADED_RATINGS = f"""
    SELECT line_id, file_name, CASE WHEN starts_with(file_name, 'val') THEN 'val' ELSE 'train' END AS dataset,
           fields[1] AS user_id, fields[2] AS business_id, ascii(fields[3]) - ascii('0') AS rating
    FROM ({_RATING_FIELDS}) WHERE has_rating AND NOT is_header"""

LOADED_BUSINESSES = f"""
    SELECT line_id, {_json_field_sql("business_id", "VARCHAR")}, {_json_field_sql("stars", "DOUBLE")},
           {_json_field_sql("review_count", "BIGINT")}, {_json_field_sql("is_open", "INTEGER")}, {_json_field_sql("categories", "VARCHAR")},
           j ->> '$.attributes.RestaurantsAttire' AS attire, j ->> '$.attributes.RestaurantsPriceRange2' AS price_range
    FROM ({_json_objects_sql("business_lines")}) WHERE json_type(j, '$.business_id') = 'VARCHAR'"""

_USER_COUNTS = ("review_count", "useful", "funny", "cool", "fans")

LOADED_USERS = f"""
    SELECT line_id, {_json_field_sql("user_id", "VARCHAR")}, {_json_field_sql("average_stars", "DOUBLE")},
           {", ".join(_json_field_sql(name, "BIGINT") for name in _USER_COUNTS)}
    FROM ({_json_objects_sql("user_lines")}) WHERE json_type(j, '$.user_id') = 'VARCHAR'"""

RATING_FILE_AUDIT = f"""
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_header) AS n_header,
           count(*) FILTER (NOT is_header AND len(fields) < 3) AS n_short,
           count(*) FILTER (NOT is_header AND len(fields) >= 3 AND NOT has_rating) AS n_bad_rating,
           count(*) FILTER (NOT is_header AND has_rating) AS n_accepted,
           n_accepted - count(DISTINCT fields[1:2]) FILTER (NOT is_header AND has_rating) AS n_repeated,
           arg_min(has_rating, line_id) AS header_looks_like_data
    FROM ({_RATING_FIELDS}) GROUP BY file_name"""


def _profile_problems_sql(
    source: str, loaded_profiles: str, numeric_columns: tuple[str, ...], **checks: str
) -> str:
    checks |= {f"missing_{name}": f"{name} IS NULL" for name in numeric_columns}
    checks["superseded"] = (
        f"line_id NOT IN (SELECT max(line_id) FROM loaded GROUP BY {source}_id)"
    )
    check_queries = (
        f"SELECT '{source}', line_id, '{problem}' FROM loaded WHERE {predicate}"
        for problem, predicate in checks.items()
    )
    return f"""(
        WITH loaded AS ({loaded_profiles})
        SELECT '{source}' AS source, line_id, CASE WHEN j IS NULL THEN 'malformed' ELSE 'no_id' END AS problem
        FROM ({_json_objects_sql(f"{source}_lines")}) WHERE line_id NOT IN (SELECT line_id FROM loaded)
        UNION ALL {" UNION ALL ".join(check_queries)})"""


_BUSINESS_PROBLEMS = _profile_problems_sql(
    "business",
    LOADED_BUSINESSES,
    ("stars", "review_count", "is_open"),
    unknown_attire="contains(lower(categories), 'restaurant') AND attire NOT IN ('casual', 'formal', 'dressy')",
    bad_price=f"contains(lower(categories), 'restaurant') AND NOT {IS_INTEGER_PRICE}",
)
_USER_PROBLEMS = _profile_problems_sql(
    "user", LOADED_USERS, ("average_stars", *_USER_COUNTS)
)
PROFILE_PROBLEMS = f"{_BUSINESS_PROBLEMS} UNION ALL {_USER_PROBLEMS}"


def _coverage_sql(dataset: str, ratings: str, other_ratings: str) -> str:
    return f"""(
        WITH own AS ({ratings}), other AS ({other_ratings}),
        pairs AS (SELECT count(*) AS n, count(DISTINCT rating) AS n_values FROM own GROUP BY user_id, business_id)
        SELECT '{dataset}' AS dataset, (SELECT count(*) FROM ratings_{dataset}) AS n_rows, count(*) AS n_usable,
            count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_businesses,
            (SELECT count(*) FROM pairs WHERE n > 1) AS n_repeated_pairs,
            (SELECT count(*) FROM pairs WHERE n_values > 1) AS n_conflicting_pairs,
            (SELECT count(*) FROM own ANTI JOIN user_profiles USING (user_id)) AS n_no_user_profile,
            (SELECT count(*) FROM own ANTI JOIN business_profiles USING (business_id)) AS n_no_business_profile,
            (SELECT count(*) FROM own ANTI JOIN other USING (user_id)) AS n_user_only_here,
            (SELECT count(*) FROM own ANTI JOIN other USING (business_id)) AS n_business_only_here,
            (SELECT count(*) FROM own SEMI JOIN other USING (user_id, business_id)) AS n_pair_in_both
        FROM own)"""


RATING_COVERAGE = f"{_coverage_sql('train', TRAIN, VALIDATION)} UNION ALL {_coverage_sql('val', VALIDATION, TRAIN)}"

ACTIVE_IDS = " UNION ALL ".join(f"""SELECT '{entity}' AS kind, {entity}_id AS entity_id,
               count(*) FILTER (dataset = 'train') AS n_train, count(*) FILTER (dataset = 'val') AS n_val,
               EXISTS (FROM {entity}_profiles p WHERE p.{entity}_id = r.{entity}_id) AS has_profile
        FROM ({RATINGS}) r GROUP BY r.{entity}_id""" for entity in ("user", "business"))
