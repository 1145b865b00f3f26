"""Loading analytic tables: JDBC appends and an idempotent partitioned load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10,
                properties: dict | None = None) -> None:
    """Append rows to a relational table in batches of ``batch_size`` rows per statement batch."""
    props = dict(properties or {})
    df.write.option("batchsize", str(batch_size)).jdbc(url, table, mode="append", properties=props)


def load_in_batches(df: DataFrame, path: str, batch_column: str) -> list:
    """Load ``df`` into a Parquet table partitioned by ``batch_column``, one partition value per write.

    Each write replaces only its own partition (dynamic partition
    overwrite), so rerunning the load after a stop - whatever was written
    before - leaves exactly one copy of every row.
    The list of batch values is one small aggregate.
    """
    values = [r[0] for r in df.select(batch_column).distinct().orderBy(batch_column).collect()]
    done = []
    for value in values:
        (df.where(F.col(batch_column) == F.lit(value)).write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(batch_column).parquet(path))
        done.append(value)
    return done
