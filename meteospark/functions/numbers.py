"""Numeric rounding and formatting rules of the published tables and texts.

Three rounding rules meet here on purpose:
* measures are rounded half away from zero on their shortest decimal form (7.95 -> 8.0);
* display values truncate the rounded measure toward zero (7.94 -> '7°C');
* daily means follow the half-to-even rule on a double's exact binary value (52.25 -> 52.2,
  0.15 -> 0.1), as Python's ``round`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEGREES_C = "°C"
PERCENT = "%"
# Largest magnitude exactly representable by a double with integer precision: sums of
# integer tenths below this divide to the correctly rounded mean.
_EXACT_DOUBLE_INT = 2.0**53


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_measure(x: Column | str, digits: int = 1) -> Column:
    """Round half away from zero on the shortest decimal form; never yields -0.0."""
    return F.round(_col(x), digits) + F.lit(0.0)


def one_decimal_text(x: Column | str) -> Column:
    """Plain decimal text with exactly one digit after the point, never exponent form."""
    return F.translate(F.format_number(_col(x), 1), ",", "")


def round_half_even_binary(x: Column | str) -> Column:
    """Round a double to one decimal by its exact binary value, exact halves to even."""
    return one_decimal_text(x).cast("double")


def unit_text(x: Column | str, unit: str) -> Column:
    """Truncate toward zero to a 32-bit integer and append the unit; null when the value is
    null or its integer part does not fit 32 bits."""
    return F.concat(_col(x).try_cast("int").cast("string"), F.lit(unit))


def tenths(x: Column | str) -> Column:
    """A one-decimal measure as an exact decimal, for summing without float error."""
    return _col(x).try_cast("decimal(38,1)")


def exact_mean(total: Column, count: Column, unit_scale: int = 1) -> Column:
    """The exact quotient total / count taken to the nearest double.

    ``total`` is an exact decimal or integer sum whose values are whole multiples of
    ``1 / unit_scale``. When ``total * unit_scale`` and ``count * unit_scale`` both fit a
    double exactly, one IEEE division of the two is correctly rounded, so the mean does not
    depend on summation order or partitioning. Beyond that range the decimal quotient is
    used. A zero count gives null.
    """
    units = F.try_multiply(total, F.lit(unit_scale)).try_cast("double")
    divisor = count.cast("double") * F.lit(float(unit_scale))
    exact = (F.abs(units) < F.lit(_EXACT_DOUBLE_INT)) & (divisor < F.lit(_EXACT_DOUBLE_INT))
    fast = units / divisor
    slow = F.try_divide(total.try_cast("decimal(38,6)"), count).cast("double")
    return F.when(count > 0, F.when(exact, fast).otherwise(slow))


def python_float_text(x: Column | str) -> Column:
    """A double written as Python writes it: the shortest decimal that reads back as the
    same double, with a '.0' on whole values, plain below 1e16 and exponent form above.
    Null stays null."""
    v = _col(x)
    java = v.cast("string")
    mantissa = F.regexp_extract(java, r"^(-?[0-9.]+)", 1)
    exponent = F.regexp_extract(java, r"E(-?[0-9]+)$", 1)
    trimmed_mantissa = F.regexp_replace(mantissa, r"\.0$", "")
    exp_int = exponent.cast("int")
    exp_text = F.concat(
        F.when(exp_int < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp_int).cast("string"), 2, "0"),
    )
    scientific = F.concat(trimmed_mantissa, F.lit("e"), exp_text)
    plain_digits = F.regexp_replace(java.try_cast("decimal(38,21)").cast("string"), r"0+$", "")
    plain = F.when(plain_digits.endswith("."), F.concat(plain_digits, F.lit("0"))).otherwise(plain_digits)
    mag = F.abs(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when((mag >= F.lit(1e16)) | ((mag < F.lit(1e-4)) & (mag > F.lit(0.0))), scientific)
        .when(exponent == "", java)
        .otherwise(plain)
    )
