"""Exact sums and the two rounding modes.

Sums are computed as decimals and then cast to the nearest double, so they do not depend on
partitioning. The part of a value that is too large or too small for the decimal type is its
*excess*. It is summed as a double and added back, so no value is rejected or dropped.

Row values and dashboard exports round half to even in binary; reports round the exact value half
away from zero. The modes differ on real data: a mean of 6961.125 rounds to 6961.12 and 6961.13
respectively.
"""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"

# Digits of precision reserved so that summing any realistic number of rows cannot overflow.
_SUM_HEADROOM_DIGITS = 14


def _split_decimal_sql(value: str, places: int) -> tuple[str, str]:
    """Return SQL expressions that split a double into a decimal and its excess.

    Casting a double to a decimal goes through a string, so small values are scaled instead.
    """
    is_small = f"abs({value}) < 1e{15 - places}D"
    scaled = f"rint(({value}) * 1e{places}D)"
    in_range = f"abs({value}) < 1e{38 - places - _SUM_HEADROOM_DIGITS}D"
    decimal = f"""
        CASE WHEN {is_small} THEN bigint({scaled}) * 1e-{places}BD
             WHEN {in_range} THEN CAST({value} AS DECIMAL(38, {places}))
             WHEN NOT {in_range} THEN 0 END"""
    residual = f"({value}) - {scaled} / 1e{places}D" if places > 2 else "0D"
    excess = (
        f"CASE WHEN {is_small} THEN {residual} WHEN {in_range} THEN 0D ELSE {value} END"
    )
    return decimal, excess


def split_money(name: str) -> dict[str, Column]:
    """Split an amount into a decimal ``<name>`` and ``<name>_excess``, for incremental totals."""
    return dict(
        zip(
            (name, f"{name}_excess"),
            map(F.expr, _split_decimal_sql(name, 2)),
            strict=True,
        )
    )


def combine_money_parts(name: str) -> Column:
    """Recombine the columns from :func:`split_money`, or their sums, into a double."""
    return F.expr(f"CAST({name} AS DOUBLE) + {name}_excess")


def money_sum(amount: str, over: WindowSpec | None = None) -> Column:
    """Return the exact sum of amounts, each rounded to cents, per group or ``over`` a window."""
    decimal, excess = _split_decimal_sql(amount, 2)
    if over is None:
        return F.expr(f"CAST(sum({decimal}) AS DOUBLE) + sum({excess})")
    return F.expr(f"sum({decimal})").over(over).cast("double") + F.expr(
        f"sum({excess})"
    ).over(over)


def measure(value: str) -> Column:
    """Convert a quantity below 10**12 to a decimal with scale 12."""
    return F.expr(_split_decimal_sql(value, 12)[0])


def measure_sum(value: str) -> Column:
    """Return the exact sum of quantities or fractions."""
    return F.expr(
        "CAST(sum({}) AS DOUBLE) + sum({})".format(*_split_decimal_sql(value, 12))
    )


def round_to_cents(amount: str) -> str:
    """Return SQL that rounds to cents, removing the floating-point error of a short sum."""
    return f"(rint(({amount}) * 100) / 100)"


def zero_if_null(value: str) -> Column:
    """Replace a null total, such as a sum over no rows, with 0."""
    return F.expr(f"coalesce({value}, 0D)")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0 or null."""
    return F.expr(
        f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
    )


def round_half_even(value: str, places: int) -> Column:
    """Scale a double, round to the nearest integer (ties to even) and scale back.

    ``bround`` rounds the decimal representation instead, so it differs on values such as 1.015.
    """
    return F.expr(f"rint(({value}) * 1e{places}D) / 1e{places}D")


def ratio_half_even(numerator: str, denominator: str, places: int) -> Column:
    """Divide as doubles and round the quotient with :func:`round_half_even`."""
    return round_half_even(
        f"try_divide(CAST({numerator} AS DOUBLE), {denominator})", places
    )


def ratio_half_away(numerator: str, denominator: str, places: int) -> Column:
    """Return the exact quotient of two totals or counts, rounded half away from zero."""
    return F.expr(
        f"{_scaled_quotient_sql(numerator, denominator, places)} / 1e{places}D"
    )


def percent_half_away(numerator: str, denominator: str, places: int) -> Column:
    """Return the exact quotient as a percentage, rounded half away from zero."""
    return F.expr(
        f"{_scaled_quotient_sql(numerator, denominator, places + 2)} / 1e{places}D"
    )


def _scaled_quotient_sql(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for the quotient in steps of ``10 ** -scale``, rounded to the nearest step.

    Decimal division is itself rounded, to as few as six places, and double rounding turns
    near-ties into ties. The remainder is exact, so it determines the rounding direction instead.
    Values outside the decimal range fall back to double division.
    """
    dividend = f"abs(TRY_CAST({numerator} AS DECIMAL(36, 12)))"
    divisor = f"abs(nullif(TRY_CAST({denominator} AS DECIMAL(26, 2)), 0))"
    step = f"({divisor} * {Decimal(10) ** -scale:f}BD)"
    remainder = f"({dividend} % {step})"
    steps = f"(({dividend} - {remainder}) / {step} + IF({remainder} >= {step} - {remainder}, 1, 0))"
    sign = f"IF(({numerator} < 0) = ({denominator} < 0), 1, -1)"
    fallback = f"rint(try_divide(double({numerator}), {denominator}) * 1e{scale}D)"
    return f"(coalesce(CAST({steps} AS DOUBLE) * {sign}, {fallback}) + 0D)"
