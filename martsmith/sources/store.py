"""A set of warehouse tables that can be replaced or appended to safely.

Parquet tables cannot be updated or deleted in place, and overwriting a path that the
same query reads destroys it. Each replacement is therefore written to a new folder
and the catalog table is then pointed at it with ``ALTER TABLE ... SET LOCATION``.
Until the switch the old version stays the table's contents, so a failed write leaves
the table readable. Appends add files to the current version and never rewrite
existing ones. Counts that a job reports are taken by the write itself, so no data is read
again for them.

Tables that must change together are published as a release: one catalog statement names the
folders of all of them, and readers open those.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import types as T


class TableStore:
    """Catalog tables in one database whose versions live below ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"martsmith_{uuid.uuid4().hex[:12]}"
        # The folders this object made, and the table each was made for.
        self._written: dict[str, str] = {}
        # Where the parts of tables stored by date are that this object replaced.
        self._parts: dict[tuple[str, datetime.date], str] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def location(self, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").filter("col_name = 'Location'").collect()
        return rows[0]["data_type"]

    def _qualified(self, path: str) -> str:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.makeQualified(hadoop_path).toString().rstrip("/")

    def _owned(self, table: str) -> bool:
        """True when the table's current data lives below this store's root."""
        return self._qualified(self.location(table)).startswith(self._qualified(self.root) + "/")

    def register(self, table: str, path: str) -> None:
        """Expose existing Parquet data as a store table. The path is only ever read."""
        if self.exists(table):
            self.spark.sql(f"DROP TABLE {self.name(table)}")
        self.spark.sql(f"CREATE TABLE {self.name(table)} USING parquet LOCATION '{path}'")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def read_or_empty(self, table: str, schema: T.StructType) -> DataFrame:
        """The table, or no rows of ``schema`` if it was never stored."""
        return self.read(table) if self.exists(table) else self.spark.createDataFrame([], schema)

    def _write(self, df: DataFrame, path: str, mode: str, counts: Mapping[str, Column]) -> dict[str, int]:
        """Write ``df`` without the columns that only ``counts`` needs (named with two underscores)."""
        observed = Observation() if counts else None
        if observed:
            df = df.observe(observed, *[column.alias(name) for name, column in counts.items()])
        df.select(*[c for c in df.columns if not c.startswith("__")]).write.mode(mode).option("compression", "zstd").parquet(path)
        return dict(observed.get) if observed else {}

    def _new_version(self, table: str) -> str:
        path = f"{self.root}/{table}/v-{uuid.uuid4().hex}"
        self._written[path] = table
        return path

    def keep(self, df: DataFrame, name: str = "intermediate") -> DataFrame:
        """Write an intermediate result and read it back; :meth:`remove_superseded` deletes it."""
        path = self._new_version(name)
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def switch(self, table: str, path: str) -> None:
        """Make a staged version the contents of ``table``."""
        if self.exists(table) and self.read(table).schema == self.spark.read.parquet(path).schema:
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {self.name(table)}")
        else:
            self.register(table, path)

    def replace(self, table: str, df: DataFrame, counts: Mapping[str, Column] = {}) -> dict[str, int]:
        """Write ``df`` as the new contents of ``table`` and switch the table to it.

        The data is written completely before the catalog changes, so ``df`` may read
        the table it replaces. ``counts`` names aggregates over the rows written, whose values
        are returned. Columns of ``df`` that begin with two underscores serve them only and
        are not stored.
        """
        path = self._new_version(table)
        found = self._write(df, path, "errorifexists", counts)
        self.switch(table, path)
        return found

    def replace_bucketed(self, table: str, df: DataFrame, keys: Sequence[str], buckets: int) -> None:
        """:meth:`replace`, with the rows dealt to ``buckets`` files by a hash of ``keys``.

        Joins on these keys then read the table without a shuffle of its rows. Spark uses that if
        there are at least as many buckets as ``spark.sql.shuffle.partitions``. Keep their number
        from one version to the next; with another one the table is made anew.
        """
        path = self._new_version(table)
        staged = f"{table}_{path.rsplit('-', 1)[1]}"
        # One task writes each bucket, so there is one file in each.
        writer = df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
        writer.option("path", path).format("parquet").saveAsTable(self.name(staged))
        if self.exists(table) and self._layout(table) == self._layout(staged):
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {self.name(table)}")
            self.spark.sql(f"DROP TABLE {self.name(staged)}")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
            self.spark.sql(f"ALTER TABLE {self.name(staged)} RENAME TO {self.name(table)}")

    def _layout(self, table: str) -> tuple:
        """What two tables must have in common for one to take over the other's files."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").filter("col_name IN ('Num Buckets', 'Bucket Columns')")
        return self.read(table).schema, sorted(tuple(row) for row in described.collect())

    def append(self, table: str, df: DataFrame, counts: Mapping[str, Column] = {}) -> dict[str, int]:
        """Add rows to ``table`` without rewriting the rows already stored; ``counts`` as in :meth:`replace`."""
        if not self.exists(table):
            return self.replace(table, df, counts)
        if not self._owned(table) or self.location(table) in self.released().values():
            # The table still points at data this store did not write, or that readers of a
            # release see; copy it first so the append never touches it.
            self.replace(table, self.read(table))
        extra = [c for c in df.columns if c.startswith("__")]
        found = self._write(df.select(*self.read(table).columns, *extra), self.location(table), "append", counts)
        self.spark.sql(f"REFRESH TABLE {self.name(table)}")
        return found

    def replace_parts(self, table: str, df: DataFrame, part: str, values: Sequence[datetime.date]) -> None:
        """Replace only some parts of a table that is stored by the date column ``part``.

        ``df`` holds all rows that the parts named by ``values`` shall have; a part without rows
        goes. The new files are complete before the catalog points to them. Files of other parts
        are neither read nor written.
        """
        path = self._new_version(table)
        df.write.partitionBy(part).parquet(path)
        self._create_by_part(table, df, part, path)
        filled = {row[part] for row in self.spark.read.schema(df.schema).parquet(path).select(part).distinct().collect()}
        for value in values:
            spec = f"{self.name(table)} {{}} PARTITION ({part} = DATE'{value}')"
            if value in filled:
                place = f"{path}/{part}={value}"
                self.spark.sql(f"ALTER TABLE {spec.format('ADD IF NOT EXISTS')} LOCATION '{place}'")
                self.spark.sql(f"ALTER TABLE {spec.format('')} SET LOCATION '{place}'")
                self._parts[table, value] = path
            else:
                self.spark.sql(f"ALTER TABLE {spec.format('DROP IF EXISTS')}")
                self._parts.pop((table, value), None)
        self.spark.sql(f"REFRESH TABLE {self.name(table)}")

    def append_parts(self, table: str, df: DataFrame, part: str) -> None:
        """Add rows to a table stored by ``part``, as new files beside those it has."""
        self._create_by_part(table, df, part, self._new_version(table))
        df.select(*self.read(table).columns).write.insertInto(self.name(table))

    def _create_by_part(self, table: str, df: DataFrame, part: str, path: str) -> None:
        if not self.exists(table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
            self.spark.sql(f"CREATE TABLE {self.name(table)} ({columns}) USING parquet PARTITIONED BY ({part}) LOCATION '{path}'")

    def publish(self, tables: Sequence[str]) -> None:
        """Let readers of releases see the current contents of ``tables``, all at the same moment.

        It serves tables that are replaced as a whole, not those stored in parts.
        """
        places = ", ".join(f"'released.{table}' = '{self.location(table)}'" for table in tables)
        self.spark.sql(f"ALTER DATABASE `{self.database}` SET DBPROPERTIES ({places})")

    def released(self) -> dict[str, str]:
        """The folder of each published table."""
        catalog = self.spark._jsparkSession.sessionState().catalog()
        properties = catalog.getDatabaseMetadata(self.database).properties()
        found = dict(self.spark.sparkContext._jvm.scala.jdk.javaapi.CollectionConverters.asJava(properties))
        return {name.removeprefix("released."): path for name, path in found.items() if name.startswith("released.")}

    def open_release(self) -> dict[str, DataFrame]:
        """The published tables; what is opened here stays the same when another release follows."""
        return {table: self.spark.read.parquet(path) for table, path in self.released().items()}

    def return_to_release(self) -> None:
        """Give the published tables the contents that readers see."""
        for table, path in self.released().items():
            if self.location(table) != path:
                self.switch(table, path)

    def versions(self) -> frozenset[str]:
        """The folders this object wrote and has not deleted."""
        return frozenset(self._written)

    def remove_superseded(self, keep: Collection[str] = ()) -> int:
        """Delete what this object wrote and no table shows any more; returns the number of versions.

        Only folders that this object made itself are deleted, and none that is published or in
        ``keep``. Call it when no query that reads an earlier version is still running.
        """
        tables = {table for table in self._written.values() if self.exists(table)}
        current = {self._qualified(self.location(table)) for table in tables}
        current |= {self._qualified(path) for path in [*self._parts.values(), *self.released().values(), *keep]}
        old = [path for path in self._written if self._qualified(path) not in current]
        for path in old:
            hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
            del self._written[path]
        return len(old)
