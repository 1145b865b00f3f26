"""Identity groups: devices and logged-in users joined into connected components.

The graph is bipartite: a device (``mid``) and a user id (``uid``) are
linked when a log line carries both.  Components are labelled with their
smallest device id by iterated min-label propagation:

1. each user takes the smallest label of its devices (a partial aggregate);
2. each device takes the smallest label of its users, if smaller;
3. pointer jumping: a device adopts the label of its label, which halves
   long chains per round.

Every round is checkpointed (to the session's shared checkpoint folder), so
lineage stays short and a lost executor only recomputes the last round.
The loop ends when a round changes no label; the driver only sees counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import work_root


def device_user_edges(lines: DataFrame) -> DataFrame:
    """Distinct (mid, uid) links of lines with a non-empty user id."""
    return lines.where(F.col("uid").isNotNull() & (F.col("uid") != "")).select("mid", "uid").distinct()


def component_labels(devices: DataFrame, edges: DataFrame) -> DataFrame:
    """(mid, label): the smallest device id of each device's component."""
    spark = devices.sparkSession
    work_root(spark)
    labels = devices.select("mid", F.col("mid").alias("label")).checkpoint()
    edges = edges.checkpoint()
    while True:
        user_min = edges.join(labels, "mid").groupBy("uid").agg(F.min("label").alias("ul"))
        device_min = edges.join(user_min, "uid").groupBy("mid").agg(F.min("ul").alias("cl"))
        step = labels.join(device_min, "mid", "left").select(
            "mid", F.least("label", F.coalesce("cl", "label")).alias("label"))
        jump = step.select(F.col("mid").alias("label"), F.col("label").alias("l2"))
        new = step.join(jump, "label", "left").select(
            "mid", F.least("label", F.coalesce("l2", "label")).alias("label")).checkpoint()
        changed = new.alias("n").join(labels.alias("o"), "mid") \
            .where(F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def device_user_groups(lines: DataFrame) -> DataFrame:
    """One row per device: its group (smallest device id), devices and users in the group."""
    devices = lines.select("mid").distinct()
    edges = device_user_edges(lines)
    labels = component_labels(devices, edges)
    sizes = labels.groupBy("label").agg(F.count("*").alias("devices"))
    users = edges.join(labels, "mid").groupBy("label").agg(F.countDistinct("uid").alias("users"))
    return (labels.join(sizes, "label").join(users, "label", "left")
            .select("mid", F.col("label").alias("group_id"), "devices",
                    F.coalesce("users", F.lit(0)).cast("bigint").alias("users")))
