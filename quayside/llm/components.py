"""Connected components of a large graph of links, by contraction.

In each round every node adopts its smallest neighbour, if that is smaller, then its neighbour's choice; the
links are rewritten to the adopted nodes and those that became loops vanish.  At least half of the
nodes that still have links disappear in each round, and no node's links are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.sinks.files import materialize


def distinct_links(links: DataFrame) -> DataFrame:
    """(a, b) with a < b, each once."""
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node that can be reached from it."""
    links = materialize(distinct_links(links), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.withColumn("root", F.col("node"))
    while not links.isEmpty():
        chosen = links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("to"))
        chosen = materialize(chosen, "links-chosen")
        onward = chosen.select(F.col("node").alias("to"), F.col("to").alias("further"))
        chosen = materialize(chosen.join(onward, "to", "left")
                             .select("node", F.coalesce("further", "to").alias("to")), "links-chosen")
        labels = materialize(labels.join(chosen.withColumnRenamed("node", "root"), "root", "left")
                             .select("node", F.coalesce("to", "root").alias("root")), "labels")
        for end in ("a", "b"):
            links = links.join(chosen.withColumnRenamed("node", end), end, "left") \
                .withColumn(end, F.coalesce("to", end)).drop("to")
        links = materialize(distinct_links(links), "links")
    return labels
