"""The star schema: calendar, product, customer, seller and order dimensions and the order-item fact.

``refresh_warehouse`` is the daily full rebuild. It reads the six raw extracts with declared
schemas, fails early when one is missing or empty, checks that dimension keys are unique once
repeated rows are dropped, and publishes the six tables as one run (see ``emporium.sources.sinks``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.dates import CALENDAR_END, CALENDAR_START, dim_date
from emporium.operators import lines as L
from emporium.sources import sinks
from emporium.sources.csv_files import read_text_csv, split_typed
from emporium.sources.landing import landing_file_routing, routed_paths, table_tokens
from emporium.sources.schemas import MULTI_LINE_TABLES, RAW_SCHEMAS, WAREHOUSE_INPUTS
from emporium.sources.tables import RawTables, buyers_once, headers_once, read_table

# Names of the published warehouse tables, in the order the rebuild writes them.
STAR_TABLES = ("date_dim", "product_dim", "customers_dim", "sellers_dim", "orders_dim", "facttable")


def dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products whose native category has an English translation, with the English name added.

    The translation table is a small fixed lookup, so Spark broadcasts it on its own size check.
    """
    return products.join(categories, "product_category_name").select(
        *[c for c in products.columns], "product_category_name_english")


def dim_customer(buyers: DataFrame) -> DataFrame:
    """Buyer records as received, one row per customer_id."""
    return buyers_once(buyers)


def dim_seller(merchants: DataFrame) -> DataFrame:
    """Seller records as received, one row per seller_id."""
    return merchants.dropDuplicates(["seller_id"])


def dim_order(headers: DataFrame) -> DataFrame:
    """Every order header as received, one row per order_id, including orders the fact drops."""
    return headers_once(headers)


def key_profile(df: DataFrame, key: str) -> tuple[int, int]:
    """(number of keys, keys with different rows) in one aggregation; exact repeated rows are alike.

    Rows are compared by hash, so two numbers for each key are shuffled instead of whole rows.
    """
    # A hash passes over nulls, so which columns are null is hashed as well.
    content = F.xxhash64(*df.columns, *[F.col(name).isNull() for name in df.columns])
    row = df.select(key, content.alias("_row")).groupBy(key).agg((F.min("_row") != F.max("_row")).alias("_differs")) \
        .agg(F.count(F.lit(1)).alias("keys"), F.count_if("_differs").alias("conflicts")).first()
    return row["keys"], row["conflicts"]


def check_inputs(frames: dict[str, DataFrame | None], keys: dict[str, tuple[str, str]]) -> None:
    """Fail naming missing or empty inputs, then dimensions whose keys repeat with different rows.

    A missing input is None. ``keys`` maps an input to (dimension name, key column); each such input
    is profiled in one aggregation that answers both questions.
    """
    empty, bad = [], []
    for name, df in frames.items():
        if df is None:
            empty.append(name)
        elif name in keys:
            dim, key = keys[name]
            n_keys, conflicts = key_profile(df, key)
            if n_keys == 0:
                empty.append(name)
            elif conflicts:
                bad.append(dim)
        elif df.isEmpty():
            empty.append(name)
    if empty:
        raise ValueError(f"required tables are missing or empty: {', '.join(sorted(empty))}")
    if bad:
        raise ValueError(f"dimension keys are not unique in: {', '.join(sorted(bad))}")


# Raw extract -> (dimension it feeds, key column).
DIMENSION_KEYS = {
    "products": ("product_dim", "product_id"),
    "buyers": ("customers_dim", "customer_id"),
    "merchants": ("sellers_dim", "seller_id"),
    "order_headers": ("orders_dim", "order_id"),
}


def build_star(spark: SparkSession, raw: RawTables, start: str = CALENDAR_START,
               end: str = CALENDAR_END) -> dict[str, DataFrame]:
    """The six star tables as lazy DataFrames, keyed by their published names."""
    return {
        "date_dim": dim_date(spark, start, end),
        "product_dim": dim_product(raw.products, raw.category_names),
        "customers_dim": dim_customer(raw.buyers),
        "sellers_dim": dim_seller(raw.merchants),
        "orders_dim": dim_order(raw.order_headers),
        "facttable": L.fact_order_items(raw.order_units, raw.order_headers, start, end),
    }


def read_landing(spark: SparkSession, landing_root: str,
                 tables: tuple[str, ...] = WAREHOUSE_INPUTS) -> tuple[dict[str, DataFrame], DataFrame]:
    """Route the landing folder's CSV files to ``tables`` and read each with its declared schema.

    Any raw extract can be named, such as ``payments`` and ``reviews``. Returns the typed tables and
    the malformed rows of all of them (text, with table and file).
    """
    tokens = table_tokens(tables)
    paths = routed_paths(landing_file_routing(spark, landing_root, tokens), tokens)
    frames, rejects = {}, []
    for name in tables:
        good, bad = split_typed(read_text_csv(spark, paths[name], name in MULTI_LINE_TABLES), RAW_SCHEMAS[name])
        frames[name] = good
        rejects.append(bad.select(F.lit(name).alias("table_name"), "source_file",
                                  F.to_json(F.struct(*[c for c in bad.columns if c != "source_file"])).alias("row")))
    quarantine = rejects[0]
    for r in rejects[1:]:
        quarantine = quarantine.unionByName(r)
    return frames, quarantine


def refresh_warehouse(spark: SparkSession, raw_root: str, out_root: str, raw_format: str = "parquet",
                      start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Rebuild and publish the star schema; return (table_name, row_count) of the six tables.

    ``raw_format`` is ``parquet`` (one dataset per table, ``<name>.parquet``) or ``landing``: a
    folder of raw header CSV files at any depth, routed to tables by the token in their names
    (``shop_orderunits_dataset.csv``) and read with declared schemas bound by header name;
    malformed rows are published with the run as ``quarantine``. The six tables become visible to
    readers together, once the completion marker is written.
    """
    extra: dict[str, DataFrame] = {}
    if raw_format == "parquet":
        frames = {name: sinks.read_if_written(read_table, spark, raw_root, name) for name in WAREHOUSE_INPUTS}
    elif raw_format == "landing":
        frames, extra["quarantine"] = read_landing(spark, raw_root)
    else:
        raise ValueError(f"unsupported raw format {raw_format!r}")
    # Exact repeated rows are copies and collapse; a key that still repeats has conflicting rows,
    # which would multiply fact rows in every join, so the rebuild stops before publishing.
    check_inputs(frames, DIMENSION_KEYS)
    star = build_star(spark, _FrameTables(frames), start, end)
    _, counts = sinks.publish(spark, out_root, {**star, **extra})
    return sinks.row_counts_frame(spark, [(t, counts[t]) for t in STAR_TABLES])


class _FrameTables:
    """Raw tables already read, with the attribute access of ``RawTables``."""

    def __init__(self, frames: dict[str, DataFrame]):
        self._frames = frames

    def __getattr__(self, name: str) -> DataFrame:
        try:
            return self._frames[name]
        except KeyError as exc:
            raise AttributeError(name) from exc


def read_star(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """The six tables of the newest complete warehouse run."""
    run_id = sinks.latest_run(spark, out_root)
    return {t: sinks.read_published(spark, out_root, t, run_id=run_id) for t in STAR_TABLES}


# Runners: each reads the raw extracts under ``root`` and returns the query's DataFrame.

def dim_product_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return dim_product(raw.products, raw.category_names)


def dim_customer_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_customer(RawTables(spark, root).buyers)


def dim_seller_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_seller(RawTables(spark, root).merchants)


def dim_order_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_order(RawTables(spark, root).order_headers)


def calendar_years(headers: DataFrame) -> tuple[str, str] | None:
    """First and last day of the whole years spanned by purchases and deliveries (two dates)."""
    row = headers.agg(
        F.least(F.min("order_purchase_timestamp"), F.min("order_delivered_customer_date")).alias("a"),
        F.greatest(F.max("order_purchase_timestamp"), F.max("order_delivered_customer_date")).alias("b"),
    ).first()
    if row is None or row["a"] is None:
        return None
    return f"{row['a'].year}-01-01", f"{row['b'].year}-12-31"


def dim_date_job(spark: SparkSession, root: str) -> DataFrame:
    """Calendar over the whole years the order data spans, from purchases to deliveries."""
    span = calendar_years(RawTables(spark, root).order_headers)
    return dim_date(spark, *span) if span else dim_date(spark, "2000-01-02", "2000-01-01")


def fact_order_items_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return L.fact_order_items(raw.order_units, raw.order_headers)


def order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return L.order_lines(raw.order_units, raw.order_headers)


def order_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return L.order_rollup(raw.order_units, raw.order_headers, raw.buyers)


def refresh_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the star from ``root`` into a fresh folder under the shared checkpoint location."""
    return refresh_warehouse(spark, root, sinks.shared_dir(spark, "warehouse"))
