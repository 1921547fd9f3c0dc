"""Numeric string parsing and arithmetic that tolerates empty input."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, octet_length, pmod, try_divide, when

FEATURE_TYPE = "decimal(18,9)"

# Valid numeric formats. Spark's casts alone would also accept control characters and
# non-ASCII digits. In these patterns \s matches ASCII whitespace and \z the end of the input.
_MANTISSA = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
INTEGER_PATTERN = r"^[+-]?+[0-9]++\z"
BIGINT_PATTERN = r"^\s*+[+-]?+0*[0-9]{1,19}+\s*+\z"
DECIMAL_PATTERN = rf"^{_MANTISSA}(?:[eE][+-]?+[0-9]++)?\z"
BOUNDED_EXPONENT_PATTERN = rf"^{_MANTISSA}(?:[eE][+-]?+[0-2]?[0-9])?\z"


def parse_bigint(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint, returning null if invalid.

    Leading and trailing whitespace is ignored.
    """
    # Fast path: most counts are a single digit, and this check is several times cheaper than regex.
    is_digit = (octet_length(text) == 1) & text.between("0", "9")
    return when(is_digit | text.rlike(BIGINT_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """A decimal(18,9) with halves rounded away from zero; null if not a number or too large."""
    parsed = text.try_cast(FEATURE_TYPE)
    # A direct decimal cast would reject 0e99 and take minutes on 1e-99999999. Treat both as zero.
    rounds_to_zero = F.abs(text.try_cast("double")) < 1e-10
    fallback = when(rounds_to_zero, lit(0).cast(FEATURE_TYPE)).otherwise(parsed)
    return when(text.rlike(BOUNDED_EXPONENT_PATTERN), parsed).when(
        text.rlike(DECIMAL_PATTERN), fallback
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is 0."""
    return try_divide(numerator, denominator)


def bin_start(value: Column, width: int) -> Column:
    """Round an integer down to the nearest multiple of ``width``."""
    if width < 1:
        raise ValueError(f"the bin width must be at least 1, not {width}")
    return value - pmod(value, lit(width))


def build_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced expression tree, which stays shallow for thousands of terms."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({build_sum_sql(terms[:middle])} + {build_sum_sql(terms[middle:])})"


def dot_product(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two array columns, unrolled to enable Spark code generation."""
    return expr(build_sum_sql([f"{left}[{i}] * {right}[{i}]" for i in range(length)]))
