"""Reading raw header CSV files with a declared schema and a quarantine for bad rows.

Fields are read as text and bound to the declared columns by the header of their own file, so files
with different column orders can be read together. They are then cast with ``try_cast``. A record
with too few or too many fields, or with a field that its column can't hold exactly, is malformed:
it goes to the quarantine with its source file instead of failing the job or turning silently into
nulls. White space is kept as received, an empty field is null while quoted empty text stays text, and
a leading byte-order mark is removed from the first column name.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.sources.schemas import REVIEWS
from emporium.sources.sinks import NO_FIELD, stored

_BOM = "\ufeff"
#: Columns beside the fields: the file of a record, and the record itself if its fields don't fit the header.
_FILE, _RECORD = "source_file", "malformed_record"


def _reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .option("nullValue", NO_FIELD)
    )


def _header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """Column names in the first record of a file, read without a Spark job; none for an empty file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
    lines = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        text = lines.readLine()
        while text is not None and text.count('"') % 2:  # a quoted name goes on in the next line
            text += "\n" + (lines.readLine() or '"')
    finally:
        lines.close()
    names = next(csv.reader([text.lstrip(_BOM)]), []) if text else []
    return tuple(name or f"_c{place}" for place, name in enumerate(names))


def read_text_csv(spark: SparkSession, paths: str | list[str], multi_line: bool = True) -> DataFrame:
    """Header CSV as all-text columns, values as received, parsed once and stored as Parquet.

    Files are grouped by their header, so the number of reads depends on how many different headers
    there are, not on the number of files. ``multi_line`` allows line breaks in quoted fields, but
    keeps Spark from splitting a large file; leave it out for tables that have none. Files without
    a header have no rows. Adds ``source_file`` and ``malformed_record``, which holds a record that
    has more or fewer fields than its header.
    """
    files = [unquote(name) for name in spark.read.text(paths).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(partial(_header, spark), files))
    alike: dict[tuple[str, ...], list[str]] = {}
    for name, header in zip(files, headers):
        if header:
            alike.setdefault(header, []).append(name)
    frames = [spark.createDataFrame([], f"{_FILE} string, {_RECORD} string")]
    for header, names in alike.items():
        schema = T.StructType([T.StructField(name, T.StringType()) for name in (*header, _RECORD)])
        read = _reader(spark, multi_line).schema(schema).option("columnNameOfCorruptRecord", _RECORD).csv(names)
        frames.append(read.withColumn(_FILE, F.input_file_name()))
    return stored(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames), "csv-text")


def _typed(raw: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """A text field as ``data_type``, and whether the type can't hold it. Only text can be empty and not null."""
    if isinstance(data_type, T.StringType):
        return raw, F.lit(False)
    raw = F.nullif(raw, F.lit(""))
    value = raw.try_cast(data_type)
    failed = raw.isNotNull() & value.isNull()
    if isinstance(data_type, T.DecimalType):  # a cast rounds further digits away
        failed |= F.coalesce(raw.try_cast(T.DecimalType(38, 18)) != value, F.lit(False))
    return value, failed


def split_typed(text: DataFrame, schema: T.StructType,
                required: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(good rows of ``read_text_csv`` typed by ``schema``, malformed rows as text with their source file).

    Columns are bound by name; a declared column the files lack is read as null. A row is malformed
    when its fields don't fit its header, when a non-empty field doesn't fit its type exactly, or
    when a ``required`` field is empty.
    """
    raw = {f.name: F.col(f.name) if f.name in text.columns else F.lit(None).cast("string") for f in schema.fields}
    typed = {f.name: _typed(raw[f.name], f.dataType) for f in schema.fields}
    failures = [F.col(_RECORD).isNotNull(), *(failed for _, failed in typed.values()), *(F.coalesce(raw[name], F.lit("")) == "" for name in required)]
    bad = reduce(lambda a, b: a | b, failures)
    good = text.where(~bad).select(*[value.alias(name) for name, (value, _) in typed.items()])
    return good, text.where(bad).select(*[value.alias(name) for name, value in raw.items()], _FILE, _RECORD)


def load_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType,
             quarantine_path: str | None = None, multi_line: bool = True) -> DataFrame:
    """Well-formed rows of raw CSV files typed by ``schema``; malformed rows written to quarantine."""
    good, bad = split_typed(read_text_csv(spark, paths, multi_line), schema)
    if quarantine_path is not None:
        bad.write.mode("errorifexists").parquet(quarantine_path)
    return good


def raw_reviews(spark: SparkSession, paths: str | list[str], quarantine_path: str | None = None) -> DataFrame:
    """Raw review CSV files typed by the review schema, with malformed rows set aside."""
    return load_csv(spark, paths, REVIEWS, quarantine_path)
