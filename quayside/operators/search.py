"""Binary search for each row's key in a constant, sorted list of boundaries, without a join or a shuffle.

Boundaries are serialized as JSON, which encodes keys of any type losslessly and adds a single literal to the plan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from quayside.functions.values import ColumnOrName

_TO_THE_MICROSECOND = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def encode_boundary(key: ColumnOrName) -> Column:
    """Serialize a key struct as a JSON boundary."""
    return F.to_json(key, _TO_THE_MICROSECOND)


def boundary_array(boundaries: Sequence[str], key_type: DataType) -> Column:
    """Parse boundaries into a constant array. A struct `key_type` with fewer fields selects only those fields."""
    return F.from_json(
        F.lit(f"[{','.join(boundaries)}]"),
        ArrayType(key_type).simpleString(),
        _TO_THE_MICROSECOND,
    )


def count_boundaries_below(
    df: DataFrame, key_col: str, boundaries: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, the number of `boundaries` (sorted ascending) strictly less than the row's key.

    Each search step determines one bit of the result in a separate projection, so the search stays
    in generated code, whose size grows only logarithmically with the number of boundaries.
    """
    if not boundaries:
        return df.withColumn(output_col, F.lit(0))
    key_type = df.schema[key_col].dataType
    row_key = F.col(key_col)
    prefix_bits = F.col("_settled")
    upper_half = F.expr("2 * _settled + 1")
    lower_half = F.expr("2 * _settled")
    search_df = df.withColumn("_settled", F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        step = 1 << bit
        pivot = F.get(
            boundary_array(boundaries[step - 1 :: 2 * step], key_type), prefix_bits
        )
        search_df = search_df.withColumn(
            "_settled", F.call_function("if", row_key > pivot, upper_half, lower_half)
        )
    # To trace a join key or a filter back to the scan, the optimizer would inline each step into the next,
    # tripling the expression size each time. The generator acts as an optimization barrier.
    return search_df.withColumn(output_col, F.explode(F.array(prefix_bits))).drop(
        "_settled"
    )
