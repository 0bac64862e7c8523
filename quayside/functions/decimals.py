"""Arbitrary-precision sums and comparisons of decimal strings (digits with at most one decimal point).

Spark decimals are limited to 38 digits. These expressions have no such limit, so 0.1 + 0.2 is exactly 0.3.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.values import let

LIMB_DIGITS = 9


def to_exact_decimal(number: Column) -> Column:
    """Return a struct that compares and sorts numerically. `digits` holds the number with zero padding normalised."""

    def to_struct(trimmed: Column) -> Column:
        n_integer_digits = F.length(F.substring_index(trimmed, ".", 1))
        return F.struct(
            n_integer_digits.alias("n_whole"),
            F.concat(F.lit("0"), trimmed).alias("digits"),
        )

    return let(
        F.regexp_replace(number, r"^0+|\.0*$|(\.[0-9]*[1-9])0+$", "$1"), to_struct
    )


def as_double(number: Column) -> Column:
    """Convert a result of `to_exact_decimal` or `exact_decimal_sum` to the nearest double."""
    return number["digits"].cast("double")


def exact_decimal_sum(numbers: Column, times: int = 1) -> Column:
    """Return `times` * the sum of a short array as an exact decimal, adding nine-digit limbs from right to left."""

    def sum_aligned(aligned: Column) -> Column:
        width = F.length(F.get(aligned, 0))

        def add_limb(acc: Column, start: Column) -> Column:
            limbs = F.transform(
                aligned,
                lambda number: F.substr(number, start, F.lit(LIMB_DIGITS)).cast(
                    "bigint"
                ),
            )
            total = F.aggregate(
                limbs, acc["carry"], lambda subtotal, limb: subtotal + limb * times
            )
            decimal_point = F.when(2 * (start - 1) == width, ".").otherwise("")
            digits = F.concat(
                decimal_point,
                F.lpad(total % 10**LIMB_DIGITS, LIMB_DIGITS, "0"),
                acc["digits"],
            )
            return make_accumulator(
                F.call_function("div", total, F.lit(10**LIMB_DIGITS)), digits
            )

        return F.aggregate(
            F.sequence(width - LIMB_DIGITS + 1, F.lit(1), F.lit(-LIMB_DIGITS)),
            make_accumulator(F.lit(0).cast("bigint"), F.lit("")),
            add_limb,
            lambda acc: F.concat(acc["carry"], acc["digits"]),
        )

    def make_accumulator(carry: Column, digits: Column) -> Column:
        return F.struct(carry.alias("carry"), digits.alias("digits"))

    return to_exact_decimal(let(let(numbers, _align_digits), sum_aligned))


def _align_digits(numbers: Column) -> Column:
    """Zero-pad all integer and fractional parts to the same number of limbs and drop the decimal points."""
    part_width = (
        F.ceil(
            F.array_max(F.transform(numbers, lambda number: F.length(number)))
            / LIMB_DIGITS
        )
        * LIMB_DIGITS
    )

    def zero_pad(number: Column) -> Column:
        integer, fraction = (
            F.split_part(number, F.lit("."), F.lit(part)) for part in (1, 2)
        )
        return F.concat(
            F.lpad(integer, part_width.cast("int"), "0"),
            F.rpad(fraction, part_width.cast("int"), "0"),
        )

    return F.transform(numbers, zero_pad)
