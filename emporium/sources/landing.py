"""Landing folder: list raw files, route them to tables, and check that required inputs exist.

Raw CSV files land as ``<prefix>_<token>_<suffix>.csv``, the token naming the table without
underscores (``orderheaders``, ``orderunits``, ...). The folder is listed through the file system
itself, because Spark's readers pass over empty files and names that start with ``_`` or ``.``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.sources.schemas import WAREHOUSE_INPUTS


def table_tokens(tables: Iterable[str]) -> dict[str, str]:
    """File-name token of each table, which is its name without underscores, and the table."""
    return {table.replace("_", ""): table for table in tables}


# Tokens of the tables that the warehouse rebuild needs.
TABLE_TOKENS = table_tokens(WAREHOUSE_INPUTS)


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` at any depth: path and length in bytes (directories excluded)."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    rows = []
    try:
        files = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(folder, True)
        while files.hasNext():
            file = files.next()
            rows.append((file.getPath().toString(), file.getLen()))
    except Py4JJavaError as exc:
        if exc.java_exception.getClass().getSimpleName() != "FileNotFoundException":
            raise
    return spark.createDataFrame(rows, "path string, length bigint")


def route_files(manifest: DataFrame, tokens: Iterable[str] = TABLE_TOKENS) -> DataFrame:
    """Add the name token of each CSV file and whether it names a known table.

    The token is the second ``_``-separated part of the base name; it is null for files that are
    not CSV or whose base name has no second part.
    """
    base = F.substring_index(F.col("path"), "/", -1)
    parts = F.split(base, "_")
    is_csv = base.endswith(".csv")
    token = F.when(is_csv & (F.size(parts) >= 2), F.get(parts, 1))
    known = F.array(*[F.lit(t) for t in tokens])
    return manifest.select(
        "path",
        F.col("length").cast("bigint").alias("length"),
        token.alias("token"),
        F.coalesce(F.array_contains(known, token), F.lit(False)).alias("routed"),
    )


def check_routing(routed: DataFrame, tokens: Mapping[str, str] = TABLE_TOKENS) -> None:
    """Fail when the folder is empty or when a token has no file, naming the tables."""
    present = {r["token"] for r in routed.where("routed").select("token").distinct().collect()}
    if not present and routed.isEmpty():
        raise FileNotFoundError("the landing folder holds no files")
    missing = sorted(set(tokens) - present)
    if missing:
        names = ", ".join(tokens[t] for t in missing)
        raise FileNotFoundError(f"no landing file for required tables: {names}")


def landing_file_routing(spark: SparkSession, root: str, tokens: Mapping[str, str] = TABLE_TOKENS) -> DataFrame:
    """One row per landed file with its token and whether it routes to a table; checks inputs.

    ``tokens`` names the tables to expect; ``table_tokens`` builds it for others than the default.
    """
    routed = route_files(file_manifest(spark, root), tokens)
    check_routing(routed, tokens)
    return routed


def routed_paths(routed: DataFrame, tokens: Mapping[str, str] = TABLE_TOKENS) -> dict[str, list[str]]:
    """Table name -> list of file paths, from a routed manifest (one path per landed file)."""
    out: dict[str, list[str]] = {}
    for r in routed.where("routed").select("token", "path").collect():
        out.setdefault(tokens[r["token"]], []).append(r["path"])
    return out
