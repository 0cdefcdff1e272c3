"""Product category labels for analytic queries.

A line's category is the English name of its product's native category, else the native name,
else ``unknown`` when the product is absent or has no category. The translation table is a fixed
lookup of a few dozen rows; the product catalogue grows with the data, so its join is left to
Spark's size-checked strategy choice (with AQE splitting skewed product keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.text import category_label


def product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """(product_id, category) for every catalogued product."""
    names = categories.select("product_category_name", "product_category_name_english") \
        .dropDuplicates(["product_category_name"])
    return (
        products.select("product_id", "product_category_name").dropDuplicates(["product_id"])
        .join(names, "product_category_name", "left")
        .select("product_id", category_label(F.col("product_category_name_english"),
                                             F.col("product_category_name")).alias("category"))
    )


def with_category(df: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category`` to rows carrying ``product_id``; unknown products get ``unknown``."""
    return df.join(product_categories(products, categories), "product_id", "left").withColumn(
        "category", F.coalesce(F.col("category"), F.lit("unknown")))
