"""Versioned Parquet tables with an atomically published current version.

Each write goes to a new folder ``<root>/<table>/v=<version>``; publishing
writes the version name into ``<root>/<table>/_CURRENT``.  Readers follow the
pointer, so a failed or held-back build never replaces what readers see, and a
half-written version is never read.  Works on any Hadoop file system.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it in one step: the text goes to a new file that is
    then renamed, so readers and a crash in between see the old text or the new one."""
    new = f"{path}.{uuid.uuid4().hex[:12]}"
    fs, p = _fs(spark, new)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(p, jvm.org.apache.hadoop.fs.Path(path), how)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


class TableStore:
    """Tables under one root folder, each with versions and a published pointer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write_version(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new, unpublished version; returns its path."""
        version = uuid.uuid4().hex[:16]
        path = f"{self.table_dir(name)}/v={version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def publish(self, name: str, path: str) -> None:
        """Point readers of ``name`` at ``path``."""
        write_text(self.spark, f"{self.table_dir(name)}/{POINTER}", path)

    def current_path(self, name: str) -> str | None:
        return read_text(self.spark, f"{self.table_dir(name)}/{POINTER}")

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no published version under {self.root}")
        return self.spark.read.parquet(path)

    def read_version(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)


def list_dirs(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().getName()
        for s in fs.listStatus(p)
        if s.isDirectory() and s.getPath().getName().startswith(prefix)
    )
