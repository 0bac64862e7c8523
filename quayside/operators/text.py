"""Extract regex matches from a text column into rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import extract_all_matches


def extract_numbers(
    df: DataFrame, text_col: str, pattern: str, output_col: str
) -> DataFrame:
    """Replace `text_col` with one row per match of `pattern`, whose first group captures digits and dots.

    `match_pos` is the zero-based match index. `output_col` is `capture` as a double, or null if invalid (e.g. 1.2.3).
    """
    matches_df = df.select(
        "*",
        F.posexplode(extract_all_matches(text_col, pattern)).alias(
            "match_pos", "capture"
        ),
    )
    return matches_df.drop(text_col).withColumn(
        output_col, F.col("capture").try_cast("double")
    )
