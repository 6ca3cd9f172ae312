"""Pearson correlation from pre-aggregated sums, and error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this many co-ratings, a product of two sums of one-digit ratings fits in 64 bits.
_MAX_BIGINT_SUPPORT = 300_000_000
# Floating-point sums accumulate rounding error, so a relative variance below this is treated as zero.
_VARIANCE_TOLERANCE = 1e-13


def pearson() -> Column:
    """Compute Pearson correlation from the integer sums ``n_co``, ``sx``, ``sy``, ``sxx``, ``syy`` and ``sxy``.

    Centering uses exact arithmetic. Returns 0 if either variable has zero variance, where Spark's ``corr`` would fail.
    """

    def comoment_sql(sum_xy: str, sum_x: str, sum_y: str) -> str:
        decimal_sql = f"CAST(n_co AS DECIMAL(19)) * {sum_xy} - CAST({sum_x} AS DECIMAL(19)) * {sum_y}"
        return f"if(n_co < {_MAX_BIGINT_SUPPORT}, double(n_co * {sum_xy} - {sum_x} * {sum_y}), double({decimal_sql}))"

    denominator = f"sqrt({comoment_sql('sxx', 'sx', 'sx')}) * sqrt({comoment_sql('syy', 'sy', 'sy')})"
    return F.expr(
        f"coalesce(try_divide({comoment_sql('sxy', 'sx', 'sy')}, {denominator}), 0D)"
    )


def pearson_from_float_sums() -> Column:
    """Compute the same correlation as ``pearson`` from floating-point sums."""
    scaled_var_x = "(n_co * sxx - sx * sx)"
    scaled_var_y = "(n_co * syy - sy * sy)"
    has_variance = f"{scaled_var_x} > {_VARIANCE_TOLERANCE} * n_co * sxx AND {scaled_var_y} > {_VARIANCE_TOLERANCE} * n_co * syy"
    return F.expr(
        f"if({has_variance}, (n_co * sxy - sx * sy) / (sqrt({scaled_var_x}) * sqrt({scaled_var_y})), 0D)"
    )


def round_for_comparison(column: str) -> Column:
    """Round to 9 decimal places so that floating-point error doesn't affect ties or threshold checks."""
    return F.expr(f"floor({column} * 1e9 + 0.5) / 1e9")


def rmse(prediction: Column | str, label: str = "rating") -> Column:
    """Return an aggregate expression for the root mean squared error."""
    error = _error(prediction, label)
    return F.sqrt(F.avg(error * error))


def mae(prediction: Column | str, label: str = "rating") -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return F.avg(F.abs(_error(prediction, label)))


def _error(prediction: Column | str, label: str) -> Column:
    return (F.col(prediction) if isinstance(prediction, str) else prediction) - F.col(
        label
    )
