"""Tables that are kept current by replacing only the partitions that change.

A set of tables lies under one root, each cut into partitions (purchase months, say). A *version* lists
the folders that hold every partition of every table, and the deliveries applied so far. To publish an
update, the changed partitions are written into new folders, and then the list, as a single file.
Readers take the newest list, so they see all tables of one version or all of the next, never a mix. An
update that stops part-way leaves no list, and nothing points to what it wrote.

Folders that no current version needs are retired. ``VersionedTables`` removes those it wrote itself;
``retired_folders`` names all others, for a retention rule on the storage.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.sources.sinks import new_run_id, read_if_written, remove_made

_LISTS = "versions"
_ENTRY = "version string, kind string, name string, part string, folder string"
_PART = "part"


@dataclass(frozen=True)
class Version:
    """Folders of every (table, partition), and the deliveries that made it."""

    name: str = ""
    folders: Mapping[tuple[str, str], tuple[str, ...]] = field(default_factory=dict)
    deliveries: frozenset[str] = frozenset()

    def parts(self, table: str) -> set[str]:
        """Partitions of ``table``."""
        return {part for name, part in self.folders if name == table}

    def paths(self) -> set[str]:
        """All folders in use."""
        return {folder for folders in self.folders.values() for folder in folders}


class VersionedTables:
    """The tables under ``root``; ``schemas`` declares each one's columns."""

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, T.StructType]) -> None:
        self.spark, self.root, self.schemas = spark, root.rstrip("/"), schemas
        self._made: set[str] = set()

    def current(self) -> Version:
        """The newest complete version; an empty one before the first update."""
        lists = read_if_written(self.spark.read.schema(_ENTRY).json, f"{self.root}/{_LISTS}")
        newest = lists.agg(F.max("version")).first()[0] if lists is not None else None
        if newest is None:
            return Version()
        folders: dict[tuple[str, str], tuple[str, ...]] = {}
        deliveries = set()
        for row in lists.where(F.col("version") == newest).collect():
            if row.kind == "delivery":
                deliveries.add(row.name)
            elif row.kind == "folder":
                folders[row.name, row.part] = (*folders.get((row.name, row.part), ()), row.folder)
        return Version(newest, folders, frozenset(deliveries))

    def read(self, table: str, version: Version, parts: Iterable[str] | None = None) -> DataFrame:
        """``table`` as of ``version``, or only the given partitions of it; other folders aren't opened."""
        wanted = version.parts(table) if parts is None else version.parts(table) & set(parts)
        paths = sorted(folder for part in wanted for folder in version.folders[table, part])
        schema = self.schemas[table]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, table: str, rows: DataFrame, part: Column) -> dict[tuple[str, str], tuple[str, ...]]:
        """Write ``rows`` into new folders by the value of ``part``; nothing shows before ``publish``."""
        base = f"{self.root}/{table}/{new_run_id()}"
        self._made.add(base)
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schemas[table].fields]
        rows.select(*columns, F.coalesce(part, F.lit("none")).alias(_PART)).write.partitionBy(_PART).parquet(base)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(base)
        names = [s.getPath().getName() for s in path.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(path) if s.isDirectory()]
        return {(table, name.removeprefix(f"{_PART}=")): (f"{base}/{name}",) for name in names if name.startswith(f"{_PART}=")}

    def publish(self, before: Version, folders: Mapping[tuple[str, str], tuple[str, ...]], delivery: str) -> Version:
        """Make ``folders`` the current version, and retire what neither it nor ``before`` needs.

        The version before stays in place for readers that have just opened it.
        """
        # Names grow with each version, whatever the clock says.
        number = int(before.name.split("-")[0]) + 1 if before.name else 1
        now = Version(f"{number:012d}-{new_run_id()}", dict(folders), before.deliveries | {delivery})
        entries = [(now.name, "delivery", name, None, None) for name in sorted(now.deliveries)]
        entries += [(now.name, "folder", table, part, folder) for (table, part), paths in sorted(now.folders.items()) for folder in paths]
        self.spark.createDataFrame(entries, _ENTRY).coalesce(1).write.mode("append").json(f"{self.root}/{_LISTS}")
        in_use = now.paths() | before.paths()
        for base in [b for b in self._made if not any(path.startswith(f"{b}/") for path in in_use)]:
            remove_made(self.spark, base)
            self._made.discard(base)
        return now

    def retired_folders(self) -> DataFrame:
        """Folders of earlier versions that the newest one no longer needs (``folder``), removed or not."""
        lists = self.spark.read.schema(_ENTRY).json(f"{self.root}/{_LISTS}").where("kind = 'folder'")
        kept = self.spark.createDataFrame([(path,) for path in sorted(self.current().paths())], "folder string")
        return lists.select("folder").distinct().join(kept, "folder", "left_anti")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of frames with the same columns."""
    return reduce(DataFrame.unionByName, frames)
