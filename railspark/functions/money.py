"""Monetary types, ticket pricing and price aggregations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"
# Balance type used once a credit overflows MONEY: the widest decimal that fits in 64 bits.
BALANCE = "decimal(18,2)"

# Purchase price per stop number travelled, regardless of the fare quoted by the search.
PRICE_PER_STOP = 10


def purchase_price() -> Column:
    """Return the price of a row's segment, in whole currency units."""
    return (
        col("end_stop_number").cast("bigint") - col("start_stop_number")
    ) * PRICE_PER_STOP


def mean_price(price: Column | str) -> Column:
    """Return the mean of non-null prices. Spark's `avg` would round a decimal to six places."""
    return try_divide(F.sum(price).cast("double"), count(price))


def total_or_zero(total: Column | str) -> Column:
    """Return a monetary total, replacing null with 0.00."""
    return coalesce(total, lit(0)).cast(MONEY_TOTAL)
