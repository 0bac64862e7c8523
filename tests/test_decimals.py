"""Test arbitrary-precision decimals against Python's fractions module."""

import random
from fractions import Fraction

from pyspark.sql import functions as F

from quayside.functions.decimals import exact_decimal_sum


def test_sums_are_exact_and_sort_numerically(spark):
    rng = random.Random(0)

    def random_decimal():
        int_part, frac_part = (
            "".join(rng.choices("00995", k=rng.choice([0, 1, 9, 10, 50])))
            for _ in range(2)
        )
        return rng.choice(
            [f"{int_part}0.{frac_part}", f"{int_part}.{frac_part}9", f"9{int_part}"]
        )

    term_lists = [
        [random_decimal() for _ in range(rng.randint(1, 4))] for _ in range(300)
    ]
    df = spark.createDataFrame(
        [(terms,) for terms in term_lists], "terms array<string>"
    )
    sums = (
        df.select(exact_decimal_sum(F.col("terms"), times=3).alias("sum"))
        .distinct()
        .orderBy("sum")
        .collect()
    )
    assert [Fraction(row.sum.digits) for row in sums] == sorted(
        {3 * sum(map(Fraction, terms)) for terms in term_lists}
    )
