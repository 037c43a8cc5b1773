"""Query entry points that run the analytics reports on a directory of raw tables.

Queries that persist a table publish it to the warehouse at ``target``, or to a temporary
warehouse if no target is given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import (
    acquisition,
    baskets,
    cash,
    categories,
    orders,
    retention,
    revenue,
    rfm,
    sketches,
)
from tillbook.marts.facts import sales_with_product_mix
from tillbook.rules import REPORTING_DATE
from tillbook.sources.warehouse import Warehouse
from tillbook.staging.shop import Shop


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and distinct customers by month, with yearly subtotals and a grand total."""
    return revenue.revenue_rollup(Shop.in_folder(spark, data_dir).sales)


def revenue_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly net revenue year over year to distinguish seasonality from decline."""
    return revenue.year_over_year(Shop.in_folder(spark, data_dir).sales)


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily net revenue anomalies against a trailing four-week baseline."""
    return revenue.daily_anomalies(Shop.in_folder(spark, data_dir).sales)


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly revenue between new and returning customers."""
    return revenue.new_vs_returning(Shop.in_folder(spark, data_dir).valid_orders)


def refund_impact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refunds as a percentage of each month's gross revenue."""
    return revenue.refund_impact(Shop.in_folder(spark, data_dir).sales)


def refund_lag_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative refunds by order month and months since the order."""
    shop = Shop.in_folder(spark, data_dir)
    return revenue.refund_lag(shop.sales, shop.refunds)


def fact_orders_cube(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a BI cube over month, country and category, with exact distinct customer counts."""
    shop = Shop.in_folder(spark, data_dir)
    sales = sales_with_product_mix(shop.valid_orders, shop.items, shop.products)
    cube = revenue.revenue_cube(sales, shop.customers)
    return Warehouse(spark, target).publish("fact_orders_cube", cube)


def average_ticket_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average gross order value per month."""
    return orders.average_ticket_by_month(Shop.in_folder(spark, data_dir).sales)


def order_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max, mean and exact median order value, per month and overall."""
    return orders.value_statistics(Shop.in_folder(spark, data_dir).sales)


def order_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of orders and revenue across order value bands."""
    return orders.value_bands(Shop.in_folder(spark, data_dir).sales)


def order_funnel_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly orders by outcome: canceled, no status, not captured, no items or sale."""
    return orders.funnel_by_month(Shop.in_folder(spark, data_dir).ledger)


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of gross revenue, plus a grand total row."""
    return categories.revenue_share(Shop.in_folder(spark, data_dir).sold_categories)


def category_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by revenue within each month to track changes in the category mix."""
    return categories.rank_by_month(Shop.in_folder(spark, data_dir).sold_categories)


def category_product_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each category's revenue is in its top products."""
    shop = Shop.in_folder(spark, data_dir)
    return categories.product_concentration(shop.sold_items, shop.products)


def payment_method_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts, capture rate and captured amount per payment method and month."""
    return cash.method_performance(Shop.in_folder(spark, data_dir).payments)


def daily_cash_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return captured and refunded amounts by transaction date, with a running balance."""
    shop = Shop.in_folder(spark, data_dir)
    return cash.daily_balance(shop.payments, shop.refunds)


def customer_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of registered customers who made a valid purchase."""
    shop = Shop.in_folder(spark, data_dir)
    return acquisition.conversion(shop.customers, shop.valid_orders)


def never_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List registered customers with no valid purchase, for activation campaigns."""
    shop = Shop.in_folder(spark, data_dir)
    return acquisition.never_buyers(shop.customers, shop.ledger)


def signup_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer counts and time to first purchase per sign-up month."""
    shop = Shop.in_folder(spark, data_dir)
    return acquisition.signup_activation(shop.customers, shop.valid_orders)


def rfm_segments(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Score registered buyers from 1 to 5 on recency, frequency and monetary value."""
    shop = Shop.in_folder(spark, data_dir)
    return rfm.rfm_segments(rfm.rfm_measures(shop.customers, shop.sales, as_of))


def customer_churn_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-time, retained, reactivated and churned customers per month."""
    return retention.churn_by_month(Shop.in_folder(spark, data_dir).sales)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's retention and net revenue by months since acquisition."""
    return retention.cohort_retention(Shop.in_folder(spark, data_dir).valid_orders)


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers over the trailing 1, 7, 30 and 90 days for each date."""
    return retention.rolling_active(Shop.in_folder(spark, data_dir).sales)


def repurchase_intervals(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Summarize repeat customers' purchase intervals and flag overdue customers for win-back."""
    return retention.repurchase_intervals(Shop.in_folder(spark, data_dir).sales, as_of)


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent product pairs with confidence and lift, for cross-selling."""
    shop = Shop.in_folder(spark, data_dir)
    return baskets.product_pairs(
        baskets.build_sale_baskets(shop.items, shop.valid_orders)
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two or more products as bundle candidates."""
    shop = Shop.in_folder(spark, data_dir)
    return baskets.product_sets(
        baskets.build_sale_baskets(shop.items, shop.valid_orders)
    )


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products by co-purchase affinity, independently of their categories."""
    shop = Shop.in_folder(spark, data_dir)
    return baskets.affinity_groups(
        baskets.build_sale_baskets(shop.items, shop.valid_orders)
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish daily HyperLogLog sketches and merge them to estimate distinct buyers per period."""
    daily = sketches.daily_customer_sketches(Shop.in_folder(spark, data_dir).sales)
    return sketches.distinct_customers(
        Warehouse(spark, target).publish("customer_sketches", daily)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of order value per country."""
    shop = Shop.in_folder(spark, data_dir)
    return sketches.order_value_quantiles(shop.sales, shop.customers)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's top products by order line count, with bounded error."""
    return sketches.dominant_products(Shop.in_folder(spark, data_dir).sold_items)
