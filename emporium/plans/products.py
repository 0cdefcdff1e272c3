"""Product and category questions, and co-purchase recommendations.

Category totals are computed in two steps: sales lines are first summed per product (a partial
aggregate, so a dominant product is combined on the map side), then labelled with the category
and summed again. Only one row per product reaches the catalogue join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.text import ratio
from emporium.operators import lines as L
from emporium.operators.categories import with_category
from emporium.operators.quantiles import exact_cuts
from emporium.operators.ranking import rank_bounded, top_k, top_k_per_group
from emporium.plans.reviews import order_scores
from emporium.sources.tables import RawTables

_DEC = "decimal(18,2)"


def category_totals(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category: revenue, units, items value (price x units) and freight (freight x units)."""
    per_product = sales.groupBy("product_id").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("price") * F.col("quantity")).alias("items_value"),
        F.sum(F.col("freight_value") * F.col("quantity")).alias("freight"),
    )
    return with_category(per_product, products, categories).groupBy("category").agg(
        F.sum("revenue").cast(_DEC).alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("items_value").cast(_DEC).alias("items_value"),
        F.sum("freight").cast(_DEC).alias("freight"),
    )


def category_revenue(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every category's sales revenue, units, share of total revenue and rank."""
    totals = category_totals(sales, products, categories)
    return totals.select(
        "category", "revenue", "units",
        ratio(F.col("revenue"), F.sum("revenue").over(Window.partitionBy())).alias("revenue_share"),
        rank_bounded("revenue").alias("revenue_rank"),
    )


def category_leaders(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Categories ranked by sales revenue and by units sold; ties share a rank."""
    totals = category_totals(sales, products, categories)
    return totals.select(
        "category", "revenue", "units",
        rank_bounded("revenue").alias("revenue_rank"),
        rank_bounded("units").alias("units_rank"),
    )


def category_price_vs_freight(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category: unit-weighted mean price and freight, and freight relative to price."""
    t = category_totals(sales, products, categories)
    avg_price = ratio(F.col("items_value"), F.col("units"))
    avg_freight = ratio(F.col("freight"), F.col("units"))
    return t.select("category", "units", avg_price.alias("avg_price"), avg_freight.alias("avg_freight")) \
        .withColumn("freight_to_price", F.try_divide(F.col("avg_freight"), F.col("avg_price")))


def category_freight_share(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category: mean selling price and the share of revenue that is freight."""
    t = category_totals(sales, products, categories)
    return t.select(
        "category", "units",
        ratio(F.col("items_value"), F.col("units")).alias("avg_selling_price"),
        ratio(F.col("freight"), F.col("revenue")).alias("freight_share"),
    )


def high_volume_low_revenue(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Categories with units at or above the median but revenue per unit below the median."""
    t = category_totals(sales, products, categories).select(
        "category", "units", "revenue", ratio(F.col("revenue"), F.col("units")).alias("revenue_per_unit"))
    med = exact_cuts(t, ["units", "revenue_per_unit"], (0.5,))
    if not med["units"]:
        return t.limit(0)
    return t.where((F.col("units").cast("double") >= F.lit(med["units"][0]))
                   & (F.col("revenue_per_unit") < F.lit(med["revenue_per_unit"][0])))


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products by revenue, by units and by distinct orders; ties by product_id."""
    per_product = sales.groupBy("product_id").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.countDistinct("order_id").alias("orders"),
    )
    parts = []
    for measure in ("revenue", "units", "orders"):
        ranked = top_k(per_product, [F.col(measure).desc(), F.col("product_id").asc()], k)
        parts.append(ranked.select(F.lit(measure).alias("measure"), "position", "product_id",
                                   F.col(measure).cast(_DEC).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def category_return_rate(sales: DataFrame, products: DataFrame, categories: DataFrame,
                         returns: DataFrame) -> DataFrame:
    """Per category: delivered (order, product, seller) triples, returned ones, rate and revenue.

    Triples are added up per product before products meet their category, so a dominant product is one row there.
    """
    per_product = returned_triples(sales, returns).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if("returned").alias("asked"),
        F.sum(F.when(F.col("returned"), F.col("revenue"))).alias("revenue"))
    return with_category(per_product, products, categories).groupBy("category").agg(
        F.sum("delivered").cast("bigint").alias("delivered_lines"),
        F.sum("asked").cast("bigint").alias("returned_lines"),
        F.sum("revenue").alias("_rr"),
    ).select(
        "category", "delivered_lines", "returned_lines",
        ratio(F.col("returned_lines"), F.col("delivered_lines")).alias("return_rate"),
        F.coalesce(F.col("_rr"), F.lit(0)).cast(_DEC).alias("returned_revenue"),
    )


def returned_triples(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Delivered (order, product, seller) triples of sales lines with revenue and a returned flag."""
    keys = ["order_id", "product_id", "seller_id"]
    triples = sales.where(F.col("delivery_date").isNotNull()).groupBy(*keys) \
        .agg(F.sum("revenue").alias("revenue"))
    asked = returns.select(*keys).distinct().withColumn("returned", F.lit(True))
    return triples.join(asked, keys, "left").withColumn("returned", F.coalesce("returned", F.lit(False)))


def category_review_scores(sales: DataFrame, products: DataFrame, categories: DataFrame,
                           reviews: DataFrame) -> DataFrame:
    """Per category: scored orders, mean order score, share scoring 2 or less, rank (1 = worst)."""
    pairs = with_category(sales.select("order_id", "product_id"), products, categories) \
        .select("order_id", "category").distinct()
    scored = pairs.join(order_scores(reviews), "order_id")
    per = scored.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.avg("score").alias("avg_score"),
        F.avg(F.when(F.col("score") <= 2, 1.0).otherwise(0.0)).alias("low_share"),
    )
    return per.withColumn("score_rank", rank_bounded("avg_score", descending=False))


def basket_pairs(baskets: DataFrame, chunk: int = 1024) -> DataFrame:
    """Each unordered product pair (a < b) once per basket that holds both.

    A basket of ``size`` products is cut into ``s = ceil(size / chunk)`` chunks by a hash of the
    product; pairs are formed on the ``s x s`` grid of (order, chunk of a, chunk of b) cells, each
    row copied ``s`` times. A basket of up to ``chunk`` products is one cell, and a basket holding
    a large share of all products is spread over many tasks, none forming more than ``chunk ** 2``
    of its pairs. Basket sizes are a grouped count joined back, never a window over one order.
    """
    sizes = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") >= 2)
    sized = baskets.join(sizes, "order_id").withColumn(
        "_s", F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(chunk))).cast("int"))
    own = F.pmod(F.xxhash64("product_id"), F.col("_s")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_s") - 1))
    left = sized.select("order_id", F.col("product_id").alias("a"), own.alias("_i"), every.alias("_j"))
    right = sized.select("order_id", F.col("product_id").alias("b"), own.alias("_j"), every.alias("_i"))
    return left.join(right, ["order_id", "_i", "_j"]).where(F.col("a") < F.col("b")).select("order_id", "a", "b")


def copurchase_recommendations(sales: DataFrame, k: int = 5, min_support: int = 2) -> DataFrame:
    """For each product, the ``k`` products most often in the same sales order.

    Baskets are the distinct products of each sales order, and every basket counts whatever its
    size. A product in fewer than ``min_support`` baskets cannot reach the support threshold with
    any partner, and a basket left with one product makes no pair, so both are pruned before
    pairing (an exact pruning). Pairs come from ``basket_pairs``, which spreads large baskets over
    many tasks; support is summed with a partial aggregate, the pairs are mirrored, and a
    per-product top-k keeps at most ``k`` rows per product per task before the final shuffle.
    The number of pairs in a basket grows with the square of its size; that is what support over
    every basket means.
    """
    # Baskets feed several branches of the plan; a reliable checkpoint in the shared checkpoint
    # folder computes them once and cuts the lineage.
    baskets = sales.select("order_id", "product_id").dropDuplicates(["order_id", "product_id"]).checkpoint()
    n_baskets = baskets.select("order_id").distinct().count()
    product_counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = product_counts.where(F.col("n") >= min_support).select("product_id")
    kept = baskets.join(frequent, "product_id", "left_semi")
    support = basket_pairs(kept).groupBy("a", "b").agg(F.count(F.lit(1)).alias("support")) \
        .where(F.col("support") >= min_support)
    ordered = support.select(F.col("a").alias("product_id"), F.col("b").alias("other_product_id"), "support") \
        .unionByName(support.select(F.col("b").alias("product_id"), F.col("a").alias("other_product_id"), "support"))
    counts_a = product_counts.select("product_id", F.col("n").alias("count_a"))
    counts_b = product_counts.select(F.col("product_id").alias("other_product_id"), F.col("n").alias("count_b"))
    scored = ordered.join(counts_a, "product_id").join(counts_b, "other_product_id")
    top = top_k_per_group(scored, ["product_id"], [
        F.col("support").desc(), F.col("count_b").asc(), F.col("other_product_id").asc()], k)
    confidence = ratio(F.col("support"), F.col("count_a"))
    return top.select(
        "product_id", "position", "other_product_id", F.col("support").cast("bigint").alias("support"),
        confidence.alias("confidence"),
        F.try_divide(confidence, F.col("count_b").cast("double") / F.lit(float(max(n_baskets, 1)))).alias("lift"),
    )


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """Sales orders per number of distinct products in the basket, with their share of orders.

    It tells how much pairing work co-purchase analysis faces: a basket of ``n`` products yields
    ``n * (n - 1) / 2`` pairs. ``pairs`` is that count summed over the orders of each size.
    """
    sizes = sales.groupBy("order_id").agg(F.countDistinct("product_id").alias("basket_size"))
    per = sizes.groupBy(F.col("basket_size").cast("int").alias("basket_size")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"))
    return per.select(
        "basket_size", "orders",
        ratio(F.col("orders"), F.sum("orders").over(Window.partitionBy())).alias("share"),
        (F.col("orders") * F.col("basket_size") * (F.col("basket_size") - 1) / 2).cast("bigint").alias("pairs"),
    )


# Runners over the raw extracts under ``root``.

def _sales(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return L.sales_lines_of(raw.order_units, raw.order_headers)


def _cat_job(fn):
    def job(spark: SparkSession, root: str) -> DataFrame:
        raw = RawTables(spark, root)
        return fn(_sales(spark, root), raw.products, raw.category_names)
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


category_revenue_job = _cat_job(category_revenue)
category_leaders_job = _cat_job(category_leaders)
category_price_vs_freight_job = _cat_job(category_price_vs_freight)
category_freight_share_job = _cat_job(category_freight_share)
high_volume_low_revenue_job = _cat_job(high_volume_low_revenue)


def top_products_job(spark: SparkSession, root: str) -> DataFrame:
    return top_products(_sales(spark, root))


def category_return_rate_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return category_return_rate(_sales(spark, root), raw.products, raw.category_names, raw.return_requests)


def category_review_scores_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return category_review_scores(_sales(spark, root), raw.products, raw.category_names, raw.reviews)


def basket_size_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return basket_size_distribution(_sales(spark, root))


def copurchase_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    return copurchase_recommendations(_sales(spark, root))
