"""Change-log jobs against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from quayside.operators import changes as CH
from tests.compare import assert_same


def test_merging_a_batch_takes_apart_only_the_rows_that_it_names(spark):
    snapshot = CH.snapshot_cells(spark.createDataFrame([("1", "a", ""), ("2", "b", "x"), ("3", None, None)], "id string, name string, size string"), "dim")
    changes = spark.createDataFrame([("dim", "2", "name", "new", 7, "update"), ("dim", "2", "size", None, 7, "update"),
                                     ("dim", "4", "id", "4", 8, "insert"), ("other", "1", "id", "1", 9, "insert")], snapshot.schema)
    renamed = {"table": "sink_table", "key": "id"}
    current = CH.last_write_wins(snapshot).withColumnsRenamed(renamed).withColumn("cols", F.when(F.col("id") == "1", F.create_map(
        F.lit("untouched"), F.lit("yes"))).otherwise(F.col("cols")))
    rows = {(r.sink_table, r.id): (r.cols, r.seqs) for r in CH.merge_rows(current, changes).collect()}
    whole = {(r.table, r.key): (r.cols, r.seqs) for r in CH.last_write_wins(snapshot.unionByName(changes)).collect()}
    # A key without a sequence would be lost if its row were taken apart into cells.
    assert rows.pop(("dim", "1"))[0] == {"untouched": "yes"} and whole.pop(("dim", "1"))
    assert rows == whole and set(rows) == {("dim", "2"), ("dim", "3"), ("dim", "4"), ("other", "1")}
