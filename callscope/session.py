"""Session-level helpers: the shared work folder and lineage cutting.

Iterative jobs (graph traversal) and jobs that write tables need a folder that
every executor can reach; iterative jobs cut lineage by writing each step
there (:func:`materialize`). It comes from the session's ``spark.checkpoint.dir``.
A local-mode session without that setting gets a new folder under its warehouse, so
tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and written tables."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    base = f"{warehouse}/callscope-{uuid.uuid4().hex[:12]}"
    spark.conf.set(_CHECKPOINT_KEY, base)
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Write ``df`` once to a new folder under the shared folder and read it back.

    Cuts lineage like a checkpoint but in a single job (a reliable checkpoint
    computes its input twice unless cached); the row count is observed during
    the write, so checking for an empty result costs no extra job.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    seen = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    df.observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), int(seen.get["n"])


def shuffle_tasks(df: DataFrame) -> int:
    """The session's number of shuffle partitions, for steps that must not run in fewer tasks.

    Without a number Spark merges shuffle partitions until they hold enough bytes. Rows that
    compress well, or that a join multiplies, then need far more memory than their bytes suggest.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Run a block with another value of a session setting, then put the old one back."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when absent)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file atomically (write then rename)."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".tmp-{os.getpid()}-{uuid.uuid4().hex[:6]}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(target):
        fs.delete(target, False)
    fs.rename(tmp, target)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small marker file, or None when it does not exist."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(jpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)
