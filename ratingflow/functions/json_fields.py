"""Strictly typed parsing of JSON Lines fields using Spark's built-in parser.

By default, ``from_json`` ignores trailing content after the first value, treats the number 7 and the
string "7" alike, and keeps the earlier of two duplicate keys if the later has a different type. To avoid
this, every string is prefixed with a marker and all fields are read as text, so the marker distinguishes
strings from other types. The line is wrapped in an array ending in a sentinel, the only object with an
unmarked key. If the sentinel is the second element, the line contained exactly one value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType

_MARKER = "_"
_STRING_BODY = r'((?:[^"\\]++|\\.)*+)'
# The parser rejects keys longer than 50,000 code units, so long keys are truncated.
MAX_KEY_CHARACTERS = 20_000
_CHARACTER = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_LONG_KEY = rf'({_CHARACTER}{{{MAX_KEY_CHARACTERS}}}+){_CHARACTER}*+(?="\s*+:)'
_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": "2000000000",
    "maxNumLen": "2000000000",
    "maxStringLen": "2000000000",
}


def parse_object(line_col: str, schema: StructType) -> Column:
    """Parse a line into a single-element array to explode: the record for ``typed_field``, or null if malformed.

    Spark cannot serialize values nested over 1,000 levels deep. A map containing one is skipped; the rest is parsed.
    """
    marked_line = F.when(
        F.octet_length(line_col) <= MAX_KEY_CHARACTERS,
        F.regexp_replace(line_col, f'"{_STRING_BODY}("?)', f'"{_MARKER}$1$2'),
    ).otherwise(
        F.regexp_replace(
            line_col, f'"(?:{_LONG_KEY}|{_STRING_BODY})("?)', f'"{_MARKER}$1$2$3'
        )
    )

    def extract_single_object(parsed: Column) -> Column:
        return F.when(F.get(parsed, 1)["last"], F.get(parsed, 0))

    def build_record_ddl(excluded_fields: list[str]) -> str:
        members = (
            f"{'' if name in excluded_fields else _MARKER}{name} string"
            for name in schema.names
        )
        return f"struct<{', '.join(members)}, last boolean>"

    def parse_record(excluded_fields: list[str]) -> Column:
        wrapped = F.concat(F.lit("["), marked_line, F.lit(',{"last":true}]'))
        values = F.from_json(
            wrapped, f"array<{build_record_ddl(excluded_fields)}>", _STANDARD_JSON
        )
        return F.transform(F.array(values), extract_single_object)[0].cast(
            build_record_ddl([])
        )

    map_fields = [field.name for field in schema if isinstance(field.dataType, MapType)]
    return F.array(
        F.coalesce(parse_record([]), parse_record(map_fields))
        if map_fields
        else parse_record([])
    )


def typed_field(record_col: str, name: str, data_type: DataType) -> Column:
    """Return a field of a parsed record, or null if it is missing or its JSON type doesn't match ``data_type``."""
    raw_value = F.col(f"{record_col}.{_MARKER}{name}")
    if isinstance(data_type, StringType):
        return F.when(
            raw_value.startswith(_MARKER), F.substr(raw_value, F.lit(len(_MARKER) + 1))
        )
    if isinstance(data_type, MapType):
        unmarked = F.regexp_replace(raw_value, f'"{_MARKER}{_STRING_BODY}"', '"$1"')
        return F.transform(
            F.array(F.from_json(unmarked, data_type, _STANDARD_JSON)), _deduplicate_keys
        )[0]
    return raw_value.try_cast(data_type)


def _deduplicate_keys(members: Column) -> Column:
    keys = F.map_keys(members)
    last_entries = F.filter(
        F.map_entries(members),
        lambda entry, i: ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), entry["key"]
        ),
    )
    return F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), F.map_from_entries(last_entries)
    ).otherwise(members)
