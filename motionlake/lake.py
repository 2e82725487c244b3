"""Zone layout and catalog registration of published tables.

A lake is a root URI with one folder per zone (``landing``, ``trusted``,
``curated``) and one catalog database. Publishing a table writes it once, to a
new folder under ``<root>/<zone>/<name>/``, and points the table's name at that
folder only when the write has succeeded. A failed write therefore leaves the
old table as it was, readers of the old files are never disturbed, and runs at
the same time don't meet. Old folders stay until someone removes them.

The root comes from the session setting ``motionlake.lake.root`` when given;
otherwise it is a ``motionlake`` folder under the session's warehouse
directory, the place Spark itself uses for managed tables.
"""

from __future__ import annotations

import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ZONES = ("landing", "trusted", "curated", "public")

ROOT_SETTING = "motionlake.lake.root"
DATABASE_SETTING = "motionlake.lake.database"

# Table names change hands one at a time within a process.
_NAMES = threading.RLock()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession, fallback: str) -> str:
    """The cluster's shared checkpoint folder; ``fallback`` is used only when none is set."""
    configured = _conf(spark, "spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir() or fallback


class Lake:
    """Zone folders under one root plus one catalog database."""

    def __init__(self, spark: SparkSession, root: str, database: str = "default"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        if database != "default":
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Lake":
        root = _conf(spark, ROOT_SETTING)
        if root is None:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            root = f"{warehouse.rstrip('/')}/motionlake"
        return cls(spark, root, _conf(spark, DATABASE_SETTING) or "default")

    # -- locations -------------------------------------------------------
    def path(self, zone: str, name: str) -> str:
        if zone not in ZONES:
            raise ValueError(f"unknown zone {zone!r}; expected one of {ZONES}")
        return f"{self.root}/{zone}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def checkpoint_dir(self) -> str:
        return checkpoint_root(self.spark, f"{self.root}/_checkpoints")

    def scratch(self, purpose: str) -> str:
        """A fresh folder under the checkpoint root for one run of ``purpose``."""
        return f"{self.checkpoint_dir()}/{purpose}-{uuid.uuid4().hex}"

    def latest(self, zone: str, name: str) -> str:
        """The newest complete folder published for a table; the table's own folder if there is none."""
        context = self.spark.sparkContext
        base = context._jvm.org.apache.hadoop.fs.Path(self.path(zone, name))
        files = base.getFileSystem(context._jsc.hadoopConfiguration())
        found = files.globStatus(context._jvm.org.apache.hadoop.fs.Path(base, "run-*/_SUCCESS")) or []
        return max((f.getPath().getParent().toString() for f in found), default=self.path(zone, name))

    # -- catalog ---------------------------------------------------------
    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def sql(self, query: str) -> DataFrame:
        """Ad hoc SQL over the registered landing, trusted and curated tables."""
        self.spark.catalog.setCurrentDatabase(self.database)
        return self.spark.sql(query)

    def register_files(self, name: str, path: str, fmt: str = "parquet") -> DataFrame:
        """Point catalog table ``name`` at existing files, replacing an older pointer.

        Only the catalog entry is replaced; dropping an external table never
        touches its files.
        """
        with _NAMES:
            if self.exists(name):
                current = (self._location(name) or "").rstrip("/")
                wanted = path.rstrip("/")
                if current == wanted or current.endswith(":" + wanted):
                    return self.table(name)
                self.spark.sql(f"DROP TABLE {self.qualified(name)}")
            self.spark.sql(f"CREATE TABLE {self.qualified(name)} USING {fmt} LOCATION '{path}'")
        return self.table(name)

    def attach(self, tables: dict[str, tuple[str, str]]) -> list[str]:
        """Register published folders by name, for a new session over an existing lake.

        ``tables`` maps a table name to its (zone, format). Folders that do not
        exist are skipped; the names registered are returned.
        """
        from pyspark.errors import AnalysisException

        attached = []
        for name, (zone, fmt) in tables.items():
            path = self.latest(zone, name)
            try:
                self.spark.read.format(fmt).load(path).schema
            except AnalysisException:
                continue
            self.register_files(name, path, fmt)
            attached.append(name)
        return attached

    def register_landing(
        self, name: str, schema: T.StructType, path: str, properties: dict[str, str] | None = None
    ) -> DataFrame:
        """Name and type a folder of delivered JSON Lines, skipping non-object lines.

        The raw text is registered as table ``<name>_lines`` and ``name``
        becomes a view that types each JSON object by exact key.
        Registration does nothing when the names already exist.
        """
        from motionlake.sources.json_lines import objects_sql, take_last_of_repeated_keys, typed_select_sql

        take_last_of_repeated_keys(self.spark)
        raw = self.qualified(f"{name}_lines")
        props = ""
        if properties:
            body = ", ".join(f"'{k}'='{v}'" for k, v in properties.items())
            props = f" TBLPROPERTIES ({body})"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {raw} (value STRING) USING text LOCATION '{path}'{props}"
        )
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.qualified(name)} AS "
            f"SELECT {typed_select_sql('_obj', schema)} FROM ({objects_sql(raw, 'value')})"
        )
        return self.table(name)

    def _location(self, name: str) -> str | None:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        for row in rows:
            if row[0] == "Location":
                return row[1]
        return None

    def location(self, name: str) -> str:
        """The folder that a published table's name stands for now."""
        return self._location(name) or ""

    def _point(self, name: str, path: str, fmt: str, schema: T.StructType, partition_by: list[str]) -> None:
        """Let ``name`` stand for the files in ``path``."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        with _NAMES:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
            self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({columns}) USING {fmt}{parts} LOCATION '{path}'")
            if partition_by:
                self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")

    # -- publishing ------------------------------------------------------
    def publish(
        self,
        df: DataFrame,
        zone: str,
        name: str,
        fmt: str = "parquet",
        partition_by: tuple[str, ...] | list[str] = (),
    ) -> DataFrame:
        """Write ``df`` to a new folder of its zone, then point the table's name there.

        Returns a read of the files just written, which later publications of
        the same name don't change.
        """
        path = f"{self.path(zone, name)}/run-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        writer = df.write.format(fmt)
        if fmt == "json":
            writer = writer.option("ignoreNullFields", "false")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self._point(name, path, fmt, df.schema, list(partition_by))
        return self.spark.read.schema(df.schema).format(fmt).load(path).select(*df.columns)

    def publish_partitions(
        self, df: DataFrame, zone: str, name: str, partition_by: list[str], fmt: str = "parquet"
    ) -> str:
        """Rewrite only the partitions that ``df`` holds; the first write creates the table.

        Later writes go to the table's present folder with dynamic partition
        overwrite (a per-write option of the file sources), so partitions
        absent from ``df`` are left alone.
        """
        if not self.exists(name):
            self.publish(df, zone, name, fmt=fmt, partition_by=partition_by)
            return self.location(name)
        path = self.location(name)
        columns = self.table(name).columns
        (
            df.select(*columns)
            .write.format(fmt)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .save(path)
        )
        # The catalog tracks the table's partitions; register the new ones.
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")
        self.spark.catalog.refreshTable(f"{self.database}.{name}")
        return path

    def row_count(self, name: str) -> DataFrame:
        return self.table(name).agg(F.count(F.lit(1)).alias("row_count"))
