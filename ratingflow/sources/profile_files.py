"""Parsers for JSON Lines profile files. A field of the wrong type becomes null without affecting other fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingflow.functions.json_fields import parse_object, typed_field
from ratingflow.scaling.sizing import repartition_if_small
from ratingflow.sources import schemas
from ratingflow.sources.text_lines import ParsedLines


def parse_businesses(lines: DataFrame) -> ParsedLines:
    """Parse business profiles, with all attributes as a map of strings."""
    return _parse_profiles(lines, schemas.BUSINESS_SCHEMA, "business_id")


def parse_users(lines: DataFrame) -> ParsedLines:
    """Parse user profiles, skipping unused and potentially large fields."""
    return _parse_profiles(lines, schemas.USER_SCHEMA, "user_id")


def _parse_profiles(lines: DataFrame, schema_ddl: str, id_column: str) -> ParsedLines:
    """Parse lines, rejecting them as 'malformed' if not a single JSON object or 'no_id' if they lack a string id."""
    schema = StructType.fromDDL(schema_ddl)
    return ParsedLines(
        repartition_if_small(lines)
        .withColumn("record", F.explode_outer(parse_object("raw_line", schema)))
        .withColumns(
            {
                field.name: typed_field("record", field.name, field.dataType)
                for field in schema
            }
        )
        .selectExpr(
            "line_id",
            *schema.names,
            f"if({id_column} IS NULL, raw_line, NULL) AS raw_line",
            f"CASE WHEN record IS NULL THEN 'malformed' WHEN {id_column} IS NULL THEN 'no_id' END AS reason",
        )
    )
