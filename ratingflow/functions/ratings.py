"""Column expressions for validating ratings and assigning cross-validation folds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

N_FOLDS = 5


def rating_digit(column: str = "stars") -> Column:
    """Parse the first character as an integer ('4.9' gives 4, '10' gives 1); null if it is not an ASCII digit."""
    return F.expr(
        f"CASE WHEN ascii({column}) BETWEEN ascii('0') AND ascii('9') THEN ascii({column}) - ascii('0') END"
    )


def missing_id_reason() -> Column:
    """Return the rejection reason for a null ``user_id`` or ``business_id``, or null if both are present."""
    return F.expr(
        "CASE WHEN user_id IS NULL THEN 'no_user_id' WHEN business_id IS NULL THEN 'no_business_id' END"
    )


def invalid_reason() -> Column:
    """Validate ``user_id``, ``business_id`` and ``stars``, returning the rejection reason or null if valid."""
    return F.coalesce(
        missing_id_reason(), F.when(rating_digit().isNull(), "bad_rating")
    )


def assign_fold(n_folds: int = N_FOLDS) -> Column:
    """Assign a fold by hashing ``user_id`` and ``business_id``, so that duplicate pairs share a fold."""
    return F.expr(
        f"int(bigint(conv(left(md5(concat(user_id, ',', business_id)), 8), 16, 10)) % {n_folds})"
    )
