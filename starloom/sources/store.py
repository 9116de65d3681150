"""Writing and reading table sets in a folder: the warehouse's primary store.

Each table is a Parquet folder ``<root>/<table>``.  A publish marks the set as loading,
writes tables in the order given (a rerun overwrites them through Spark's overwrite mode;
nothing is deleted by hand), and writes a manifest last that marks the set complete, so
readers never pick up a half-written load.
"""

from __future__ import annotations

import json
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MANIFEST = "_manifest"

_LOCKS: dict[str, threading.RLock] = {}
_LOCKS_GUARD = threading.Lock()


def path_lock(path: str) -> threading.RLock:
    """A lock per output path, so jobs started from several threads of one application
    build a shared table once instead of writing it side by side."""
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(path, threading.RLock())


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_tables(spark: SparkSession, root: str) -> list[str]:
    """Names of the table folders under ``root`` (hidden and marker entries skipped)."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write one table as Parquet; ``partition_by`` lays it out in one folder per value."""
    path = f"{root}/{name}"
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_table(df: DataFrame, root: str, name: str) -> None:
    """Replace a written table by one that may be computed from it.

    The new table is complete before the old one is set aside (under ``_replaced``, where it
    stays), so a stop at any point leaves a whole copy.
    """
    spark, tag = df.sparkSession, uuid.uuid4().hex
    new = write_table(df, f"{root}/_new", f"{name}-{tag}")
    fs, table = _fs(spark, f"{root}/{name}")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(path(f"{root}/_replaced"))
    if not (fs.rename(table, path(f"{root}/_replaced/{name}-{tag}")) and fs.rename(path(new), table)):
        raise OSError(f"could not replace {table}; the new table is in {new}")


def write_tables(tables: Mapping[str, DataFrame], root: str, mode: str = "overwrite",
                 parallelism: int = 4, within: str = "") -> dict[str, str]:
    """Write independent tables as concurrent Spark jobs (one driver thread each), each to its
    own folder or to the folder ``within`` it (a partition, say).

    Small tables such as dimensions are dominated by per-job latency; submitting them
    together lets the scheduler run their tasks side by side.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
        futures = {name: pool.submit(write_table, df, root, f"{name}/{within}".rstrip("/"), mode)
                   for name, df in tables.items()}
        return {name: fut.result() for name, fut in futures.items()}


def read_table(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """Read a written table; a known schema (JSON) skips reading file footers and restores
    the column order (partition columns otherwise come last)."""
    if not schema:
        return spark.read.parquet(f"{root}/{name}")
    declared = StructType.fromJson(json.loads(schema))
    return spark.read.schema(declared).parquet(f"{root}/{name}").select(*declared.fieldNames())


class TableSet(Mapping):
    """Written tables by name, each opened on first use (reading a table lists its files,
    so a report that needs three tables does not pay for ten)."""

    def __init__(self, spark: SparkSession, root: str, names: Iterable[str],
                 schemas: Mapping[str, str] | None = None, rows: Mapping[str, int] | None = None):
        self._spark, self._root = spark, root
        self._names = list(names)
        self._schemas = dict(schemas or {})
        self._open: dict[str, DataFrame] = {}
        self.rows = dict(rows or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._open:
            self._open[name] = read_table(self._spark, self._root, name, self._schemas.get(name))
        return self._open[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_table_set(spark: SparkSession, root: str, names: Iterable[str],
                   schemas: Mapping[str, str] | None = None,
                   rows: Mapping[str, int] | None = None) -> TableSet:
    return TableSet(spark, root, names, schemas, rows)


def schemas_of(tables: Mapping[str, DataFrame]) -> dict[str, str]:
    return {name: df.schema.json() for name, df in tables.items()}


def _manifest_path(root: str) -> str:
    return root if root.rsplit("/", 1)[-1].startswith("_") else f"{root}/{MANIFEST}"


def write_manifest(spark: SparkSession, root: str, content: Mapping) -> None:
    """Record a small JSON document next to the tables (one line, one file).

    The document is written aside and renamed over the old one, so readers and reruns after a
    stop find either the old or the new one, never part of it.
    """
    jvm = spark.sparkContext._jvm
    fs, hpath = _fs(spark, _manifest_path(root))
    aside = jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f".{hpath.getName()}-{uuid.uuid4().hex}")
    out = fs.create(aside, True)
    try:
        out.write(bytearray(json.dumps(dict(content), sort_keys=True).encode("utf-8")))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(aside), fs.makeQualified(hpath), options)


def read_manifest(spark: SparkSession, root: str) -> dict | None:
    fs, hpath = _fs(spark, _manifest_path(root))
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


def mark_loading(spark: SparkSession, root: str) -> None:
    """Mark the table set under ``root`` as being rewritten, so readers rebuild or wait
    instead of using a half-written set."""
    write_manifest(spark, root, {"status": "loading"})


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Size and modification time of each input path, to tell when sources change."""
    parts = []
    for path in paths:
        fs, hpath = _fs(spark, path)
        status = fs.getFileStatus(hpath)
        size = fs.getContentSummary(hpath).getLength()
        parts.append(f"{path}:{size}:{status.getModificationTime()}")
    return "|".join(parts)


def is_current(spark: SparkSession, root: str, name: str, stamp: str) -> bool:
    """Whether a previous run completed the table ``name`` from inputs with this ``stamp``."""
    done = read_manifest(spark, f"{root}/_{name}")
    return bool(done and done.get("stamp") == stamp)


def ensure_table(spark: SparkSession, root: str, name: str, stamp: str, build,
                 extra: Mapping | None = None) -> DataFrame:
    """The table ``name`` under ``root``, rebuilt by ``build()`` unless a previous run
    wrote it from inputs with the same ``stamp``.

    The stamp is recorded in a per-table manifest written after the table, so a stopped
    run is simply redone.
    """
    marker = f"{root}/_{name}"
    with path_lock(marker):
        if not is_current(spark, root, name, stamp):
            write_table(build(), root, name)
            write_manifest(spark, marker, {"stamp": stamp, **(extra or {})})
    return read_table(spark, root, name)
