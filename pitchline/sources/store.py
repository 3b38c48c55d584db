"""Where jobs write: a folder of Parquet tables, CSV reports and the refresh log.

The folder must be shared by the whole cluster. By default it is a new run folder below the
session's ``spark.checkpoint.dir`` (the cluster's shared checkpoint folder); a caller can name
another one with ``pitchline.warehouse.dir`` or pass ``root``. Every written table is read back
from storage, which both returns exactly what was written and cuts the lineage, so a lost
executor recomputes from the written files rather than from the landed pages.

A table is a folder of numbered versions. A write adds the next version and never touches an
earlier one, so a job can merge into the table that it reads, run any number of times in one
folder, and leave readers of the old version undisturbed. Only versions written to their end
count; what a lost run left half-written is ignored.
"""

from __future__ import annotations

import itertools
import tempfile
import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_DIR_CONF = "pitchline.warehouse.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``), which a cluster shares.

    Only a local session (one machine, where a local folder is shared by definition) gets a
    new temporary folder when none is set; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if base:
        return base
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitchline-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("no shared folder: set spark.checkpoint.dir on the session")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this run: the configured warehouse folder, else a new folder
    below the session's checkpoint folder."""
    configured = spark.conf.get(WAREHOUSE_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark).rstrip('/')}/pitchline-{uuid.uuid4().hex[:12]}"


class Store:
    """A folder of tables written by the jobs of one run."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or shared_root(spark)).rstrip("/")
        self._log_turn = threading.Lock()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        """The path and its file system, as Hadoop knows them."""
        sc = self.spark.sparkContext
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path, hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())

    def _versions(self, name: str) -> list[tuple[int, bool]]:
        """Number of every version of a table, ascending, and whether it was written to its end."""
        folder, fs = self._fs(self.path(name))
        if not fs.exists(folder):
            return []
        found = [s.getPath().getName() for s in fs.listStatus(folder)]
        return sorted((int(n[1:]), fs.exists(self._fs(f"{self.path(name)}/{n}/_SUCCESS")[0]))
                      for n in found if n[:1] == "v" and n[1:].isdigit())

    def current(self, name: str) -> str | None:
        """The folder of a table's newest complete version."""
        done = [number for number, complete in self._versions(name) if complete]
        return f"{self.path(name)}/v{done[-1]:06d}" if done else None

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write a table's next version and read it back.

        A partitioned write first rebalances rows on the partition columns, so each folder gets
        a few files instead of one per task; adaptive execution splits a hot partition value
        across several tasks rather than sending it to one.
        """
        versions = self._versions(name)
        path = f"{self.path(name)}/v{versions[-1][0] + 1 if versions else 1:06d}"
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        # Read with the written schema: an empty result leaves no data file to infer it from.
        back = self.spark.read.schema(df.schema).parquet(path)
        return back.select(*df.columns)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Append rows to a table's newest version, never rewriting files; returns the whole table."""
        path = self.current(name) or f"{self.path(name)}/v000001"
        df.write.mode("append").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def read(self, name: str) -> DataFrame | None:
        """A stored table, or None when it was never written or was written empty (an empty
        write leaves no data file to read a schema from)."""
        path = self.current(name)
        if path is None:
            return None
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as exc:
            if "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def write_csv(self, df: DataFrame, file_name: str, single_file: bool = True) -> DataFrame:
        """Write a report as CSV with one header line, quoting where needed and NULL as empty.

        With ``single_file`` the rows go through one writer task into ``<root>/<file_name>``,
        keeping their order; use it for reports whose size is bounded by a roster or a
        season, not by the landed history. A report of an earlier run is kept under a name that
        ends in its number. Returns the written rows read back.
        """
        target = self.path(file_name)
        old, fs = self._fs(target)
        if fs.exists(old):
            number = next(n for n in itertools.count(1) if not fs.exists(self._fs(f"{target}.{n}")[0]))
            fs.rename(old, self._fs(f"{target}.{number}")[0])
        options = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""'}
        if not single_file:
            df.write.mode("overwrite").options(**options).csv(target)
        else:
            parts = f"{target}.parts-{uuid.uuid4().hex[:8]}"
            df.coalesce(1).write.mode("overwrite").options(**options).csv(parts)
            self._move_single_part(parts, target)
        # On reading, an unquoted empty field is NULL and a quoted one ("") an empty text: the
        # reader reports unquoted empties as its null marker, so that marker must not be "".
        return (
            self.spark.read.options(header="true", quote='"', escape='"', nullValue="\u0000", emptyValue="")
            .schema(df.schema).csv(target)
        )

    def _move_single_part(self, parts_dir: str, target: str) -> None:
        """Move the one part file a coalesced write produced to ``target``; remove the folder
        that this run created for it."""
        sc = self.spark.sparkContext
        jvm = sc._jvm
        src_dir = jvm.org.apache.hadoop.fs.Path(parts_dir)
        fs = src_dir.getFileSystem(sc._jsc.hadoopConfiguration())
        part = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
        if len(part) != 1:
            raise RuntimeError(f"expected one part file in {parts_dir}, found {len(part)}")
        dst = jvm.org.apache.hadoop.fs.Path(target)
        fs.rename(part[0], dst)
        fs.delete(src_dir, True)

    def log(self, rows: DataFrame) -> DataFrame:
        """Append refresh-log rows (table_name, datetime_updated, rows_number).

        Jobs that run side by side take turns, as Spark can't append to one folder twice at a time.
        """
        with self._log_turn:
            return self.append(
                rows.select("table_name", F.col("datetime_updated").cast("timestamp_ntz"), F.col("rows_number")
                            .cast("long")),
                "refresh_log",
            )
