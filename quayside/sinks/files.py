"""File outputs that survive replays and restarts.

Micro-batch outputs are committed once: a batch is written to a hidden
folder, which then gets the batch's name in one rename.  A batch replayed
after a failure finds that name taken and leaves it, so a job reading the
folders as a stream sees every row once.  Snapshot tables (dimensions) are written
as a new version folder and published by atomically replacing a small
pointer file, so readers see either the old or the new version, never a
partly written one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT"


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> bool:
    """Commit one micro-batch's rows to its own folder; returns False if an earlier attempt has done so already."""
    final, fs = _fs(df.sparkSession, batch_folder(root, batch_id))
    if fs.exists(final):
        # A stateful query fails unless its replayed batch is computed as well.
        df.write.format("noop").mode("overwrite").save()
        return False
    attempt, _ = _fs(df.sparkSession, os.path.join(root, f"_attempt-{batch_id}-{uuid.uuid4().hex[:8]}"))
    df.write.format(fmt).partitionBy(*partition_by).save(str(attempt))
    if not fs.rename(attempt, final):
        raise OSError(f"could not commit {final}")
    return True


def publish_version(spark: SparkSession, root: str, version: int) -> None:
    """Point readers of ``root`` at ``version`` with an atomic rename of the pointer file."""
    jvm = spark._jvm
    tmp_path, fs = _fs(spark, os.path.join(root, f".{POINTER}.{version}.tmp"))
    out = fs.create(tmp_path, True)
    out.write(bytearray(str(version).encode()))
    out.close()
    final_path = jvm.org.apache.hadoop.fs.Path(os.path.join(root, POINTER))
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        final_path.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    rename_option = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE
    context.rename(tmp_path, final_path, options)


def current_version(spark: SparkSession, root: str) -> int | None:
    path, fs = _fs(spark, os.path.join(root, POINTER))
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream))
    text = reader.readLine()
    reader.close()
    return int(text)


def version_folder(root: str, version: int) -> str:
    return os.path.join(root, f"v={version}")


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write a full snapshot as a new version and publish it once the write has committed."""
    df.write.mode("overwrite").parquet(version_folder(root, version))
    publish_version(df.sparkSession, root, version)


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    version = current_version(spark, root)
    if version is None:
        return None
    return spark.read.parquet(version_folder(root, version))


def is_published(spark: SparkSession, root: str, version: int) -> bool:
    """Whether a version was published already, so that a batch run again must leave it alone: readers may use it."""
    current = current_version(spark, root)
    return current is not None and current >= version


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet stage table in the shared work folder and read it back.

    Used where several branches of a job consume the same costly input
    (parsed JSON): they then read compact columns instead of each parsing
    the raw text again, and lineage is cut at the stage.
    """
    from quayside.session import fresh_folder

    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
