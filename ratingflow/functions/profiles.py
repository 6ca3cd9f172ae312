"""Row-level feature expressions for profiles."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attribute keys used by the model, and the integer encoding of attire values.
ATTIRE_KEY = "RestaurantsAttire"
PRICE_KEY = "RestaurantsPriceRange2"
ATTIRE_CODES = {"casual": 1, "formal": 2, "dressy": 3}


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"CASE WHEN abs({column}) < double('inf') THEN {column} END")


def is_open() -> Column:
    return F.expr("is_open <=> 1")


def categories_contain(keyword: str) -> Column:
    """Check ``categories`` for an ASCII keyword as a case-insensitive substring, e.g. 'shop' matches 'Workshops'."""
    return F.coalesce(
        F.col("categories").rlike(f"(?i){re.escape(keyword)}"), F.lit(False)
    )


def is_restaurant() -> Column:
    return categories_contain("restaurant")


def is_shop() -> Column:
    return categories_contain("shop")


def category_names() -> Column:
    """Split ``categories`` on commas into a sorted array of distinct, lowercased, trimmed names."""
    return F.expr(
        "sort_array(array_except(transform(split(lower(categories), ','), name -> trim(name)), array('')))"
    )


def attire() -> Column:
    return F.try_element_at("attributes", F.lit(ATTIRE_KEY))


def price_range() -> Column:
    return F.try_element_at("attributes", F.lit(PRICE_KEY))


def attire_code() -> Column:
    """Return the attire code, or null if the value is missing or has no exact match in ``ATTIRE_CODES``."""
    code_map = F.create_map(
        *(F.lit(item) for entry in ATTIRE_CODES.items() for item in entry)
    )
    return F.try_element_at(code_map, attire())


def price_code() -> Column:
    """Parse the price range as an integer of up to nine digits, returning null for anything else."""
    trimmed = F.trim(price_range())
    return F.when(trimmed.rlike(r"\A[+-]?[0-9]{1,9}\z"), trimmed.try_cast("int"))
