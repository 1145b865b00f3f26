"""Reading the warehouse inputs.

A *topic* is an append-only message table with ``topic_offset``,
``received_at`` and ``payload``.  Offline, a topic is a Parquet dataset; in
production the same columns come from Kafka (``value`` cast to string), so
the jobs only ever see those three columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType([
    T.StructField("topic_offset", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("payload", T.StringType(), True),
])

DIMENSION_TABLES = ("dim_user_info", "dim_base_province", "dim_sku_info",
                    "dim_base_category3", "dim_base_trademark")


def table_path(base_dir: str, name: str) -> str:
    """Path of a named input table under a folder of Parquet tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def spread_if_few_splits(df: DataFrame) -> DataFrame:
    """Spread an input read in fewer splits than the cluster has cores over all of them.

    JSON parsing is the costly step of every job, and a topic written as a
    few large row groups would otherwise be parsed by a handful of tasks.
    The check happens at planning time; inputs already split finely (the
    normal case for a large topic) are left as they are, with no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_topic(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A topic as a batch DataFrame of (topic_offset, received_at, payload)."""
    df = read_table(spark, base_dir, name)
    df = df.select(F.col("topic_offset").cast("bigint").alias("topic_offset"),
                   F.col("received_at").cast("timestamp").alias("received_at"),
                   F.col("payload").cast("string").alias("payload"))
    return spread_if_few_splits(df)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path (on any Hadoop file system) is a single file."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def has_files(spark: SparkSession, pattern: str) -> bool:
    """Whether any path (on any Hadoop file system) matches a pattern."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(jpath)
    return found is not None and len(found) > 0


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a one-file glob."""
    if is_file(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def stream_parquet(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def stream_topic(spark: SparkSession, path: str | DataFrame, max_files_per_trigger: int | None = 1) -> DataFrame:
    """A topic (a Parquet file or folder of files) as a stream, one file per trigger by default; a stream stays as it is."""
    if isinstance(path, DataFrame):
        return path
    return stream_parquet(spark, path, TOPIC_SCHEMA, max_files_per_trigger)


def kafka_topic(spark: SparkSession, servers: str, topic: str, group_id: str) -> DataFrame:
    """A Kafka topic as a stream of the same three columns (requires the Kafka connector)."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("kafka.group.id", group_id)
           .option("startingOffsets", "earliest")
           .load())
    return raw.select(F.col("offset").alias("topic_offset"),
                      F.col("timestamp").alias("received_at"),
                      F.col("value").cast("string").alias("payload"))


def read_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The routing-rule table from a Parquet folder."""
    return read_table(spark, base_dir, "table_process")


def read_rules_jdbc(spark: SparkSession, url: str, table: str = "table_process",
                    properties: dict | None = None) -> DataFrame:
    """The routing-rule table from a relational database."""
    return spark.read.jdbc(url, table, properties=properties or {})


def snake_to_camel(df: DataFrame) -> DataFrame:
    """Rename snake_case columns to camelCase, as some readers of the rule table expect."""
    def camel(name: str) -> str:
        head, *rest = name.split("_")
        return head + "".join(part[:1].upper() + part[1:] for part in rest)
    return df.toDF(*[camel(c) for c in df.columns])


def read_dimension(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A dimension snapshot with empty strings read as null (all columns are text)."""
    df = read_table(spark, base_dir, name)
    return df.select([F.when(F.col(c) == "", None).otherwise(F.col(c).cast("string")).alias(c)
                      for c in df.columns])
