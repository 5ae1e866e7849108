"""Numeric helpers: lenient integer coercion, half-even rounding, ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlog.functions.text import strip

# Decimal text: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE]([+-]?[0-9]+))?$"
# Fast paths: plain integers, and integers with an all-zero fraction, short
# enough to fit a 64-bit integer without any check.
INTEGER_TEXT = r"^[+-]?[0-9]{1,18}$"
ZERO_FRACTION_TEXT = r"^[+-]?[0-9]{1,18}\.0*$"

_INT64_MIN = -(2**63)
_INT64_MAX = 2**63 - 1


def lenient_int(col: Column) -> Column:
    """Coerce text to a nullable BIGINT.

    Stripped decimal text whose value is a whole number inside the signed
    64-bit range gives that number (``' 5 '``, ``'5.0'`` and ``'1e2'`` all
    work); anything else, such as ``'2.5'``, ``'5d'`` or ``'3+'``, is null.
    Plain integers and integers with a zero fraction are cast directly. For
    other decimal text the digits decide whether the value is whole: the
    exponent must reach the last digit of the fraction that isn't zero. Only
    then is it cast, to DECIMAL(38,0), so no fraction is rounded away. Casts
    only see text that matched its pattern, since a failing cast is slow.
    """
    s = strip(col)
    mantissa, exponent = F.regexp_extract(s, DECIMAL_TEXT, 1), F.regexp_extract(s, DECIMAL_TEXT, 4)
    zero = ~mantissa.rlike("[1-9]")
    digits = F.replace(mantissa, F.lit("."), F.lit(""))
    fraction = F.when(F.instr(mantissa, ".") > 0, F.length(F.substring_index(mantissa, ".", -1))).otherwise(0)
    trailing_zeros = F.length(digits) - F.length(F.rtrim(digits, F.lit("0")))
    shift = F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("bigint"))
    whole = s.rlike(DECIMAL_TEXT) & ~zero & (shift >= fraction - trailing_zeros) & (shift <= 40 + fraction)
    d = F.when(whole, s).try_cast("decimal(38,0)")
    fits = (d >= F.lit(_INT64_MIN)) & (d <= F.lit(_INT64_MAX))
    general = F.when(s.rlike(DECIMAL_TEXT) & zero, F.lit(0).cast("bigint")).when(fits, d.try_cast("bigint"))
    return (
        F.when(s.rlike(INTEGER_TEXT), s.cast("bigint"))
        .when(s.rlike(ZERO_FRACTION_TEXT), F.substring_index(s, ".", 1).cast("bigint"))
        .otherwise(general)
    )


def rnd(col: Column, places: int) -> Column:
    """Round half to even at ``places`` decimals in double arithmetic.

    ``rint(x * 10^d) / 10^d``: Spark's ``round`` rounds half up and
    ``bround`` works in decimal, and neither gives the same ties.
    """
    scale = float(10**places)
    return F.rint(col.cast("double") * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: Column, den: Column, default: float = 0.0) -> Column:
    """``num / den`` as a double, or ``default`` when ``den`` is zero or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(default))


def exact_mean_rounded(values: Column, places: int) -> Column:
    """Aggregate: mean of ``values`` rounded half-even at ``places``, computed in decimal.

    Double sums depend on the order rows are added, so a mean that lies
    exactly on a rounding midpoint could round either way depending on
    partitioning. Summing in DECIMAL(38,16) is exact for inputs with up
    to 16 decimals, so the result is the same however the rows are split.
    """
    return F.bround(F.avg(values.cast("decimal(38,16)")), places).cast("double")


def exact_squared_error(p: Column, y: Column) -> Column:
    """``(p - y)^2`` in DECIMAL, exact for probabilities with up to 8 decimals."""
    diff = (p - y).cast("decimal(18,8)")
    return diff * diff
