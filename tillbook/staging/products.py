"""The product dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillbook import rules
from tillbook.functions.text import is_blank


def label_uncategorized(
    products: DataFrame, label: str = rules.UNCATEGORIZED
) -> DataFrame:
    """Replace blank categories with ``label`` so that their revenue still appears in reports."""
    category = when(is_blank("category"), label).otherwise(col("category"))
    return products.withColumn("category", category)
