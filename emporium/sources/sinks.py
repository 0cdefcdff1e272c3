"""Writing and reading published datasets.

Parquet has no multi-table commit, so a set of tables is published as a *run*: every table is
written into a fresh folder ``<root>/<table>/<run_id>``, and a completion marker
``<root>/complete_runs/<run_id>`` is written last. Readers take the newest run that has a marker,
so they never see a half-written run or mix tables of two runs. A run that stopped part-way has
no marker and is ignored; rerunning writes a new complete run, which takes the place of the last.
Nothing is overwritten or deleted: earlier runs stay until whoever owns the storage prunes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKERS = "complete_runs"

#: A null marker that no CSV field holds. With Spark's default marker, quoted empty text would turn null.
NO_FIELD = "\x00"


def new_run_id() -> str:
    """Sortable, unique run identifier: UTC time then a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def run_path(root: str, run_id: str, table: str) -> str:
    """Folder of one table of one run."""
    return f"{root.rstrip('/')}/{table}/{run_id}"


def read_if_written(read: Callable[..., DataFrame], *where) -> DataFrame | None:
    """``read(*where)``, or None when nothing was written there yet; any other failure is raised."""
    try:
        return read(*where)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared intermediate folder and read back, for results used repeatedly."""
    path = shared_dir(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder or file that the caller wrote earlier in the same run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a Parquet dataset into a folder that must not exist yet."""
    df.write.mode("errorifexists").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a header CSV dataset into a folder that must not exist yet, with its text as it is."""
    (df.write.mode("errorifexists").option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))


def replace_csv_file(df: DataFrame, path: str) -> None:
    """Make ``path`` one header CSV file with all rows of ``df``, which must be small enough for one file.

    The file is written elsewhere first and then takes the place of the one before it in a single step,
    so a program that opens ``path`` finds a whole result at any time, the last one if this run stops.
    """
    spark, (folder, _, name) = df.sparkSession, path.rpartition("/")
    hadoop = spark._jvm.org.apache.hadoop.fs
    written = f"{folder.rpartition('/')[0]}/_{name}-{new_run_id()}"
    write_csv(df.coalesce(1), written)
    here, target = hadoop.Path(written), hadoop.Path(path)
    files = here.getFileSystem(spark._jsc.hadoopConfiguration())
    part = next(s.getPath() for s in files.listStatus(here) if s.getPath().getName().endswith(".csv"))
    files.mkdirs(target.getParent())
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    options[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    hadoop.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration()).rename(
        files.makeQualified(part), files.makeQualified(target), options)
    remove_made(spark, written)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read what ``write_csv`` wrote: quoted empty text stays text, an empty field is null."""
    reader = spark.read.option("header", "true").option("nullValue", NO_FIELD)
    return (reader.option("inferSchema", "true") if schema is None else reader.schema(schema)).csv(path)


def mark_complete(spark: SparkSession, root: str, run_id: str, counts: Mapping[str, int]) -> None:
    """Write the completion marker of a run, listing its tables and their row counts."""
    schema = T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ])
    rows = [(run_id, name, int(n)) for name, n in counts.items()]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").json(
        run_path(root, run_id, _MARKERS))


def publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame],
            fmt: str = "parquet", run_id: str | None = None) -> tuple[str, dict[str, int]]:
    """Write ``tables`` as one run under ``root`` and mark it complete; return the run id and counts.

    ``fmt`` is ``parquet``, ``csv`` (with header) or ``text`` (one string column, one line per row).

    Row counts are read back from the written files, so they describe what readers will see.
    """
    run_id = run_id or new_run_id()
    counts: dict[str, int] = {}
    for name, df in tables.items():
        path = run_path(root, run_id, name)
        if fmt == "parquet":
            write_parquet(df, path)
            counts[name] = spark.read.parquet(path).count()
        elif fmt == "csv":
            write_csv(df, path)
            counts[name] = spark.read.option("header", "true").csv(path).count()
        elif fmt == "text":
            df.write.mode("errorifexists").text(path)
            counts[name] = spark.read.text(path).count()
        else:
            raise ValueError(f"unsupported format {fmt!r}")
    mark_complete(spark, root, run_id, counts)
    return run_id, counts


def complete_runs(spark: SparkSession, root: str) -> DataFrame | None:
    """Markers of every complete run under ``root`` (run_id, table_name, row_count), None without any."""
    reader = spark.read.schema("run_id string, table_name string, row_count bigint")
    return read_if_written(reader.json, run_path(root, "*", _MARKERS))


def latest_run(spark: SparkSession, root: str) -> str:
    """Id of the newest complete run under ``root``; fails when there is none."""
    runs = complete_runs(spark, root)
    newest = runs.agg(F.max("run_id")).first()[0] if runs is not None else None
    if newest is None:
        raise FileNotFoundError(f"no complete run under {root}")
    return newest


def read_published(spark: SparkSession, root: str, table: str, fmt: str = "parquet",
                   schema: T.StructType | str | None = None, run_id: str | None = None) -> DataFrame:
    """Read one table of the newest complete run (or of ``run_id``), all part files."""
    path = run_path(root, run_id or latest_run(spark, root), table)
    if fmt == "parquet":
        return spark.read.parquet(path)
    return read_csv(spark, path, schema)


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared ``spark.checkpoint.dir`` for intermediate output."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return f"{base.rstrip('/')}/emporium/{name}-{new_run_id()}"


def row_counts_frame(spark: SparkSession, counts: Iterable[tuple[str, int]],
                     name_col: str = "table_name") -> DataFrame:
    """Small report frame of (name, row_count) pairs."""
    schema = T.StructType([
        T.StructField(name_col, T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ])
    return spark.createDataFrame([(n, int(c)) for n, c in counts], schema)
