"""Layered table storage: Parquet tables under one root, one folder per layer.

Tables live at ``<root>/<layer>/<name>`` on whatever file system the cluster
uses (HDFS, object store or local disk); nothing here depends on a catalogue
service, so a restarted job finds the tables a previous run wrote.

Replacing a table writes a new version beside the old one.  The version counts
once an empty file that names it stands in the table's ``_log`` folder, and the
last one counts.  Until then, and after a failed write, readers see the version
before.  Older versions stay, as running queries may still read them.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


#: How tables are stored.  Values that differ little from the one before take little room, so copies of rows take almost none.
COMPACT = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0"}


class Lake:
    """Reads, writes, stages and publishes layer tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths -------------------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def path_exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def current(self, layer: str, name: str) -> str | None:
        """Folder of the version that counts, or None when there is no complete table.

        A folder that Spark wrote directly, such as a streaming file sink's, is its own version.
        """
        base = self.path(layer, name)
        fs, log = self._fs(f"{base}/_log")
        if fs.exists(log):
            entries = sorted(f.getPath().getName() for f in fs.listStatus(log))
            if entries:
                return f"{base}/{entries[-1].split('-', 1)[1]}"
        written = self.path_exists(f"{base}/_SUCCESS") or self.path_exists(f"{base}/_spark_metadata")
        return base if written else None

    def exists(self, layer: str, name: str) -> bool:
        """True when a complete table is present."""
        return self.current(layer, name) is not None

    def new_version(self, layer: str, name: str) -> str:
        """Folder for the next version of a table; nothing reads it before ``commit``."""
        return f"{self.path(layer, name)}/{uuid.uuid4().hex}"

    def commit(self, version: str) -> None:
        """Makes a written version the one that counts."""
        base, name = version.rsplit("/", 1)
        fs, log = self._fs(f"{base}/_log")
        done = [int(f.getPath().getName().split("-", 1)[0]) for f in fs.listStatus(log)] if fs.exists(log) else []
        fs.create(self._fs(f"{base}/_log/{max(done, default=0) + 1:012d}-{name}")[1], False).close()

    def files_version(self, paths: Iterable[str]) -> str:
        """Short hash of the names, lengths and write times of all files below ``paths``."""
        found = []
        for path in paths:
            fs, p = self._fs(path)
            files = fs.listFiles(p, True)
            while files.hasNext():
                f = files.next()
                found.append(f"{f.getPath().toString()} {f.getLen()} {f.getModificationTime()}")
        return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]

    # -- reading and writing ------------------------------------------------
    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current(layer, name) or self.path(layer, name))

    def read_or_none(self, layer: str, name: str) -> DataFrame | None:
        """The table, or None when it is absent or unreadable."""
        if not self.exists(layer, name):
            return None
        try:
            return self.read(layer, name)
        except AnalysisException:
            return None

    def replace_table(self, df: DataFrame, layer: str, name: str) -> None:
        """Replaces the table with ``df``; a write that fails leaves the old table."""
        version = self.new_version(layer, name)
        df.write.options(**COMPACT).parquet(version)
        self.commit(version)

    def create_table_as(self, df: DataFrame, layer: str, name: str) -> None:
        """Stores ``df`` as a new table; fails if the table already exists."""
        if self.exists(layer, name):
            raise FileExistsError(f"table {layer}.{name} already exists")
        self.replace_table(df, layer, name)

    def clone_and_insert(self, like: DataFrame, rows: DataFrame, layer: str, name: str) -> None:
        """Creates the table empty with ``like``'s schema, then appends ``rows`` by name."""
        version = self.new_version(layer, name)
        like.limit(0).write.options(**COMPACT).parquet(version)
        rows.select(*like.columns).write.mode("append").options(**COMPACT).parquet(version)
        self.commit(version)

    # -- staged, all-or-nothing publishing ----------------------------------
    def stage(self, df: DataFrame, layer: str, name: str) -> tuple[DataFrame, str]:
        """Writes ``df`` once as a version that doesn't count yet and reads it back.

        Validation then reads the stored files instead of recomputing the
        plan, and ``commit`` publishes them without another copy.
        """
        version = self.new_version(layer, name)
        df.write.options(**COMPACT).parquet(version)
        return self.spark.read.parquet(version), version

    def drop_staged(self, version: str) -> None:
        """Removes a version that ``stage`` wrote in this run and nothing has committed."""
        fs, p = self._fs(version)
        fs.delete(p, True)
