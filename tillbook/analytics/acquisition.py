"""Customer acquisition metrics. A buyer has at least one valid order, with or without items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, datediff, median, when

from tillbook import rules
from tillbook.functions.dates import month_label
from tillbook.functions.money import percentage
from tillbook.staging.orders import first_purchases


def conversion(customers: DataFrame, valid_orders: DataFrame) -> DataFrame:
    """Return one row with registered, buyer and non-buyer counts and the conversion rate."""
    registered = count("*")
    buyers = count("first_order_date")
    return customers.join(first_purchases(valid_orders), "customer_id", "left").agg(
        registered.alias("registered_customers"),
        buyers.alias("buyers"),
        (registered - buyers).alias("never_buyers"),
        percentage(buyers, registered, 1).alias("conversion_pct"),
    )


def never_buyers(customers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return registered customers with no valid order, along with their attempted order counts."""
    attempts = ledger.groupBy("customer_id").agg(
        count("*").alias("attempted_orders"),
        F.max("order_date").alias("last_attempt_date"),
        bool_or(rules.is_valid()).alias("has_bought"),
    )
    return (
        customers.join(attempts, "customer_id", "left")
        .fillna({"attempted_orders": 0, "has_bought": False})
        .filter(~col("has_bought"))
        .drop("has_bought")
    )


def signup_activation(customers: DataFrame, valid_orders: DataFrame) -> DataFrame:
    """Compute buyer counts and median days to first purchase per sign-up month.

    The exact median keeps one counter per distinct delay, so memory is bounded by the date range.
    """
    days_to_purchase = datediff("first_order_date", "signup_date")
    delay = when(days_to_purchase >= 0, days_to_purchase)
    return (
        customers.join(first_purchases(valid_orders), "customer_id", "left")
        .groupBy(month_label("signup_date").alias("signup_month"))
        .agg(
            count("*").alias("registered"),
            count("first_order_date").alias("buyers"),
            count_if(delay <= 30).alias("buyers_within_30_days"),
            median(delay).alias("median_delay_days"),
        )
    )
