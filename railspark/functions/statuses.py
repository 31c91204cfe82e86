"""Ticket and reservation statuses and their predicates. All comparisons are exact matches."""

from pyspark.sql import Column
from pyspark.sql.functions import col

PAID = "PAID"
REFUNDED = "REFUNDED"

HELD = "HELD"
PURCHASED = "PURCHASED"
EXPIRED = "EXPIRED"
CANCELLED = "CANCELLED"

# Searches treat a seat as occupied in these statuses, even if the hold is past its expiry time.
OPEN_STATUSES = (HELD, PURCHASED)
# Terminal statuses: a reservation cannot transition out of these.
FINAL_STATUSES = (EXPIRED, CANCELLED)


def is_paid() -> Column:
    return col("ticket_status") == PAID


def is_refunded() -> Column:
    return col("ticket_status") == REFUNDED


def is_held() -> Column:
    return col("status") == HELD


def is_purchased() -> Column:
    return col("status") == PURCHASED
