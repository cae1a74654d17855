"""Currency conversion at each shop's current rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankbooks.functions.text import strip_ws
from tankbooks.operators.catalog import with_rate


def convert_currency(live: DataFrame, rates: DataFrame) -> DataFrame:
    """Every live amount in dollars and bolivares at the shop's current rate.

    A row is in dollars when its currency, trimmed, is exactly 'USD'; anything
    else (NULL included) is bolivares.  The row's own stored rate is not used.
    """
    usd = F.coalesce(strip_ws("currency") == F.lit("USD"), F.lit(False))
    amount = F.col("amount").cast("double")
    return with_rate(live, rates).select(
        "row_id",
        "store_id",
        F.when(usd, amount).otherwise(amount / F.col("r")).alias("amount_usd"),
        F.when(usd, amount * F.col("r")).otherwise(amount).alias("amount_ves"),
    )
