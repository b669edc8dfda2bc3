"""Deterministic quantiles with bounded memory use."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGNIFICANT_DIGITS = 4


def quantize(value: Column, step: float) -> Column:
    """Round a value to an integer number of steps with at most four significant digits."""
    steps = value / step
    digits = (
        F.floor(F.log10(F.least(F.greatest(F.abs(steps), F.lit(1.0)), F.lit(1e308))))
        + 1
    )
    steps_per_bin = F.pow(10.0, F.greatest(digits - _SIGNIFICANT_DIGITS, F.lit(0)))
    return F.rint(steps / steps_per_bin) * steps_per_bin * step


def quantized_quantiles(
    value: Column, probabilities: float | list[float], step: float
) -> Column:
    """Return exact quantiles of the values after applying :func:`quantize`.

    Spark keeps a count per distinct value, and quantization bounds that cardinality. Unlike
    ``percentile_approx``, the result does not depend on row order.
    """
    return F.percentile(quantize(value, step), probabilities)
