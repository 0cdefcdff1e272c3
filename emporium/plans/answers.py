"""The answer job: three business questions over the star schema.

* Q1 ``revenue_by_state_month``: fact revenue per customer state, year and month of the order date.
* Q2 ``top_categories``: the two English categories with the highest fact revenue, with units.
* Q3 ``top_sellers_by_state``: in each seller state, the seller or sellers with the top revenue.

``kpi_answers`` reads a published star, stores Q1 and Q3 and prints Q2 without storing it. A stored answer
is one header CSV file, ``business_answer/Q1/answer.csv`` or ``business_answer/Q3/answer.csv``, which any
program can open. Each run replaces it in a single step.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.dates import month_name
from emporium.operators import lines as L
from emporium.operators.ranking import best_per_group, top_k
from emporium.plans import warehouse as W
from emporium.sources import sinks
from emporium.sources.landing import file_manifest
from emporium.sources.tables import RawTables, buyers_once

# Column types of the stored Q1 answer, used to read it back without inference.
Q1_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("total_revenue", T.DecimalType(18, 2)),
])

# Column types of the stored Q3 answer.
Q3_SCHEMA = T.StructType([
    T.StructField("seller_state", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("total_revenue", T.DecimalType(18, 2)),
])


def revenue_by_state_month(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Q1: exact fact revenue per (customer state, year, month name) of the order date."""
    people = buyers_once(customers).select("customer_id", "customer_state")
    return (
        fact.select("customer_id", "order_date", "revenue")
        .join(people, "customer_id")
        .groupBy(
            F.col("customer_state").alias("state"),
            F.year("order_date").cast("int").alias("year"),
            month_name(F.col("order_date")).alias("month_name"),
        )
        .agg(F.sum("revenue").cast("decimal(18,2)").alias("total_revenue"))
    )


def top_categories(fact: DataFrame, products_dim: DataFrame, k: int = 2) -> DataFrame:
    """Q2: the ``k`` English categories with the highest revenue (rounded half up), with units sold.

    Ties are broken by category name. Rows whose product is not in the product dimension drop.
    """
    per_category = (
        fact.select("product_id", "count", "revenue")
        .join(products_dim.select("product_id", "product_category_name_english"), "product_id")
        .groupBy("product_category_name_english")
        .agg(
            F.sum("count").cast("bigint").alias("quantity_sold"),
            F.round(F.sum("revenue"), 2).cast("decimal(18,2)").alias("total_revenue"),
        )
    )
    ranked = top_k(per_category, [F.col("total_revenue").desc(), F.col("product_category_name_english").asc()], k)
    return ranked.select("product_category_name_english", "quantity_sold", "total_revenue")


def top_sellers_by_state(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Q3: per seller state, every seller whose total fact revenue equals the state's maximum."""
    per_seller = (
        fact.select("seller_id", "revenue")
        .groupBy("seller_id")
        .agg(F.sum("revenue").cast("decimal(18,2)").alias("total_revenue"))
        .join(sellers.select("seller_id", "seller_state").dropDuplicates(["seller_id"]), "seller_id")
    )
    return best_per_group(per_seller, ["seller_state"], "total_revenue").select(
        "seller_state", "seller_id", "total_revenue")


def answer_file(root: str, question: str) -> str:
    """Where the current answer to ``question`` (``Q1`` or ``Q3``) lies under ``root``."""
    return f"{root.rstrip('/')}/business_answer/{question}/answer.csv"


def store_answers(root: str, answers: Mapping[str, DataFrame]) -> None:
    """Replace the stored answers under ``root``, one for each question."""
    for question, answer in answers.items():
        sinks.replace_csv_file(answer, answer_file(root, question))


def kpi_answers(spark: SparkSession, star_root: str, answers_root: str) -> DataFrame:
    """Answer Q1-Q3 on the newest published star; store Q1 and Q3, print Q2; return (answer, row_count)."""
    star = W.read_star(spark, star_root)
    q1 = revenue_by_state_month(star["facttable"], star["customers_dim"])
    q2 = top_categories(star["facttable"], star["product_dim"])
    q3 = top_sellers_by_state(star["facttable"], star["sellers_dim"])
    store_answers(answers_root, {"Q1": q1, "Q3": q3})
    q2_rows = q2.collect()
    for row in q2_rows:
        print(f"Q2 {row['product_category_name_english']}: {row['quantity_sold']} units, revenue {row['total_revenue']}")
    return sinks.row_counts_frame(
        spark, [("Q1", read_q1_answer(spark, answers_root).count()), ("Q2", len(q2_rows)),
                ("Q3", read_q3_answer(spark, answers_root).count())], name_col="answer")


def read_q1_answer(spark: SparkSession, answers_root: str) -> DataFrame:
    """The stored Q1 answer, typed by ``Q1_SCHEMA``."""
    return sinks.read_csv(spark, answer_file(answers_root, "Q1"), Q1_SCHEMA)


def read_q3_answer(spark: SparkSession, answers_root: str) -> DataFrame:
    """The stored Q3 answer, typed by ``Q3_SCHEMA``."""
    return sinks.read_csv(spark, answer_file(answers_root, "Q3"), Q3_SCHEMA)


def stored_answer_summary(spark: SparkSession, answers_root: str) -> DataFrame:
    """For each stored answer, the CSV files in its folder, its rows and its total revenue."""
    found = []
    for question, schema in (("Q1", Q1_SCHEMA), ("Q3", Q3_SCHEMA)):
        folder = answer_file(answers_root, question).rpartition("/")[0]
        files = file_manifest(spark, folder).where(F.col("path").endswith(".csv")).count()
        found.append(sinks.read_csv(spark, folder, schema).agg(
            F.lit(question).alias("answer"), F.lit(files).cast("bigint").alias("csv_files"), F.count("*").alias("row_count"),
            F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(18,2)").alias("total_revenue")))
    return found[0].unionAll(found[1])


def store_q1_answer(spark: SparkSession, root: str, answers_root: str | None = None) -> str:
    """Compute Q1 from the raw extracts under ``root`` and replace the answer under ``answers_root``.

    Without ``answers_root`` the answer goes to a fresh shared folder. Returns the folder.
    """
    raw = RawTables(spark, root)
    fact = L.fact_order_items(raw.order_units, raw.order_headers)
    answers_root = answers_root or sinks.shared_dir(spark, "answers")
    store_answers(answers_root, {"Q1": revenue_by_state_month(fact, raw.buyers)})
    return answers_root


# Runners over the raw extracts under ``root``.

def revenue_by_state_month_job(spark: SparkSession, root: str, answers_root: str | None = None) -> DataFrame:
    """Replace the Q1 answer under ``answers_root`` (by default a fresh shared folder) and return its rows."""
    return read_q1_answer(spark, store_q1_answer(spark, root, answers_root))


def top_categories_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    fact = L.fact_order_items(raw.order_units, raw.order_headers)
    return top_categories(fact, W.dim_product(raw.products, raw.category_names))


def top_sellers_by_state_job(spark: SparkSession, root: str, answers_root: str | None = None) -> DataFrame:
    """Replace the Q3 answer under ``answers_root`` (by default a fresh shared folder) and return its rows."""
    raw = RawTables(spark, root)
    best = top_sellers_by_state(L.fact_order_items(raw.order_units, raw.order_headers), raw.merchants)
    answers_root = answers_root or sinks.shared_dir(spark, "answers")
    store_answers(answers_root, {"Q3": best})
    return read_q3_answer(spark, answers_root)


def kpi_answers_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the star from ``root`` into a shared folder, then run the answer job on it."""
    star_root = sinks.shared_dir(spark, "warehouse")
    W.refresh_warehouse(spark, root, star_root)
    return kpi_answers(spark, star_root, sinks.shared_dir(spark, "answers"))
