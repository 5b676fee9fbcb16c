"""Committed table versions: readers see a table before or after a write, never part of it.

A table lives in a folder ``<root>/<name>/``. Data is written by Spark into
fresh sub-folders; only after Spark's own commit succeeded is a small
commit marker ``_commit-<sequence>`` created. A marker either *replaces* the
table by one folder or *appends* one folder to it. Readers replay the
markers in order. Markers are created once and never changed, so every
publication is one atomic file creation and nothing is ever deleted.

A stopped run leaves at most an unreferenced data folder, so a restart
needs no cleanup. Stores grow by appends of only their new rows, so a run
never rewrites what earlier runs stored. One writer per table at a time.

Changes to several tables can be made as one (:func:`one_run`). Their markers
name the run and count only once the single file ``<root>/_runs/<run>``
exists, which is created last.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_commit-"
RUNS = "_runs"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, jpath


def _markers(spark: SparkSession, folder: str) -> list[str]:
    _, fs, jfolder = _fs(spark, folder)
    if not fs.exists(jfolder):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jfolder) if s.getPath().getName().startswith(MARKER))


def _read_marker(spark: SparkSession, path: str) -> tuple[str, str, str | None]:
    """What a marker does, with which data folder, and the run it belongs to, if any."""
    jvm, fs, marker = _fs(spark, path)
    stream = fs.open(marker)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        action, data = reader.readLine().strip().split(" ", 1)
        return action, data, reader.readLine()
    finally:
        stream.close()


def _create(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; fails when it exists."""
    _, fs, file = _fs(spark, path)
    out = fs.create(file, False)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()


def finished_runs(spark: SparkSession, root: str) -> frozenset[str]:
    """The runs under ``root`` whose changes count. Read several tables with the same set to see them at one moment."""
    _, fs, folder = _fs(spark, f"{root.rstrip('/')}/{RUNS}")
    return frozenset(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else frozenset()


@contextmanager
def one_run(spark: SparkSession, root: str, run: str | None = None) -> Iterator[str]:
    """Changes committed with the run id this gives appear together when the block ends, or never if it fails.

    With ``run`` the block joins that run, which ends elsewhere.
    """
    current = run or uuid.uuid4().hex
    yield current
    if run is None:
        _create(spark, f"{root.rstrip('/')}/{RUNS}/{current}", "")


def _replay(spark: SparkSession, root: str, name: str, runs: frozenset[str] | None = None) -> list[tuple[str, str]]:
    """The committed parts of ``name`` in order: ("data", path) and ("removed", path) entries."""
    folder = f"{root.rstrip('/')}/{name}"
    runs = finished_runs(spark, root) if runs is None else runs
    parts: list[tuple[str, str]] = []
    for m in _markers(spark, folder):
        action, data, run = _read_marker(spark, f"{folder}/{m}")
        if run and run not in runs:
            continue
        path = data if ("/" in data or ":" in data) else f"{folder}/{data}"
        if action == "replace":
            parts = [("data", path)]
        elif action == "append":
            parts.append(("data", path))
        else:
            # The removals of a delta apply to what was committed before it, not to its own rows.
            parts += [("removed", f"{path}/removed"), ("data", f"{path}/added")]
    return parts


def table_parts(spark: SparkSession, root: str, name: str) -> list[str]:
    """Data folders that make up the committed table, oldest first."""
    return [p for kind, p in _replay(spark, root, name) if kind == "data"]


def read_table(spark: SparkSession, root: str, name: str, schema=None, runs: frozenset[str] | None = None) -> DataFrame | None:
    """The committed table, or None when nothing was committed yet.

    ``runs`` are the runs whose changes count, all finished ones by default.

    Rows of a part are dropped when a later delta removed their key. The
    removals are first reduced to the last one of every key, so however many
    deltas there are, the rows meet them in one join.
    """
    parts = _replay(spark, root, name, runs)
    if not parts:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    removals = [i for i, (kind, _) in enumerate(parts) if kind == "removed"]
    last = removals[-1] if removals else -1
    settled = [p for kind, p in parts[last + 1:] if kind == "data"]
    out = reader.parquet(*settled) if settled else None
    open_parts = [(i, p) for i, (kind, p) in enumerate(parts[:last + 1]) if kind == "data"]
    if open_parts:
        rows = _numbered(reader, open_parts)
        removed = _numbered(spark.read, [(i, parts[i][1]) for i in removals])
        key = removed.columns[0]
        removed = removed.groupBy(key).agg(F.max("_part").alias("_removed"))
        kept = rows.join(removed, key, "left").where(F.col("_removed").isNull() | (F.col("_removed") < F.col("_part")))
        kept = kept.select(*[c for c in rows.columns if c != "_part"])
        out = kept if out is None else kept.unionByName(out)
    return out


def _numbered(reader, parts: list[tuple[int, str]]) -> DataFrame:
    """The rows of several parts, each with the place of its part in the table's history as ``_part``."""
    frames = [reader.parquet(path).withColumn("_part", F.lit(i)) for i, path in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def append_delta(added: DataFrame, removed: DataFrame, root: str, name: str, token: str | None = None,
                 run: str | None = None) -> str:
    """Commit a change: rows whose key is in ``removed`` disappear, then ``added`` rows appear.

    The key is the first column of ``removed``. Only the change is written,
    never the whole table. With a ``token`` the change is committed once,
    like :func:`append_once`. Returns its folder, which holds both tables.
    """
    spark = added.sparkSession
    done = committed_part(spark, root, name, token) if token else None
    if done:
        return done
    target = _tagged(root, name, token) if token else new_version(root, name)
    added.write.mode("errorifexists").parquet(f"{target}/added")
    removed.write.mode("errorifexists").parquet(f"{target}/removed")
    commit(spark, target, "delta", run)
    return target


def compact(spark: SparkSession, root: str, name: str) -> str:
    """Fold all committed parts and deltas of ``name`` into one new version."""
    return publish(read_table(spark, root, name), root, name)


def _commit(spark: SparkSession, folder: str, action: str, data: str, run: str | None = None) -> None:
    markers = _markers(spark, folder)
    sequence = int(markers[-1][len(MARKER):]) + 1 if markers else 1
    _create(spark, f"{folder}/{MARKER}{sequence:012d}", f"{action} {data}\n{run or ''}\n")


def adopt(spark: SparkSession, root: str, name: str, path: str) -> None:
    """Start table ``name`` from existing Parquet data at ``path`` without copying it.

    Does nothing when the table already has commits.
    """
    folder = f"{root.rstrip('/')}/{name}"
    if not _markers(spark, folder):
        _commit(spark, folder, "append", path)


def new_version(root: str, name: str) -> str:
    """A fresh data folder for ``name``; write into it, then :func:`commit` it."""
    return f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"


def commit(spark: SparkSession, version_path: str, action: str = "replace", run: str | None = None) -> None:
    """Make a fully written data folder part of the table (``replace`` or ``append``), with ``run`` once that ends."""
    folder, data = version_path.rstrip("/").rsplit("/", 1)
    _commit(spark, folder, action, data, run)


def publish(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None, run: str | None = None) -> str:
    """Replace table ``name`` by ``df``; returns the data folder written."""
    return _write(df, root, name, "replace", partition_by, run)


def append(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None, run: str | None = None) -> str:
    """Add the rows of ``df`` to table ``name``; returns the data folder written."""
    return _write(df, root, name, "append", partition_by, run)


def _write(df: DataFrame, root: str, name: str, action: str, partition_by: list[str] | None, run: str | None) -> str:
    target = new_version(root, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    commit(df.sparkSession, target, action, run)
    return target


def _tagged(root: str, name: str, token: str) -> str:
    return f"{root.rstrip('/')}/{name}/t-{token}-{uuid.uuid4().hex}"


def append_once(df: DataFrame, root: str, name: str, token: str) -> str:
    """Append ``df`` to ``name`` unless a part tagged ``token`` is already committed.

    Streaming sinks pass their micro-batch id, so a batch replayed after a
    restart is not added twice. Returns the committed part of ``token``.
    """
    spark = df.sparkSession
    done = committed_part(spark, root, name, token)
    if done:
        return done
    target = _tagged(root, name, token)
    df.write.mode("errorifexists").parquet(target)
    commit(spark, target, "append")
    return target


def committed_part(spark: SparkSession, root: str, name: str, token: str) -> str | None:
    """The part of ``name`` that was committed under ``token``, if any, also when it was folded since."""
    folder = f"{root.rstrip('/')}/{name}"
    runs = finished_runs(spark, root)
    for marker in reversed(_markers(spark, folder)):
        _, data, run = _read_marker(spark, f"{folder}/{marker}")
        if data.startswith(f"t-{token}-") and (not run or run in runs):
            return f"{folder}/{data}"
    return None
