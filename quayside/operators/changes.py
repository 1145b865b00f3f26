"""Database change routing and keyed merges.

Change messages (Maxwell-style JSON: ``table``, ``type``, ``data``, ...) are
cleaned, matched to a routing rule on (source table, operation), pruned to
the rule's column list and sent either to a fact stream or to a dimension
table.  Dimension tables (and the order / payment state tables) are then
maintained by key with last-write-wins per column.

The merge never keeps a row's history in one place: every change is
exploded into (table, key, column, value, sequence) cells, the latest cell
per column wins (a partial aggregate), and rows are reassembled from the
winning cells.  A hot key costs one cell per column per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import json as J
from quayside.operators.joins import broadcast_if_small

# Sink types that route a change, and where to.
ROUTED_TARGETS = {"kafka": "fact", "hbase": "dim"}


def classify_changes(topic: DataFrame) -> DataFrame:
    parsed = J.with_parsed(topic, keep=["topic_offset", "received_at", "payload"])
    v = F.col("v")
    reason = (F.when(~J.is_object(v), F.lit("malformed"))
              .when(~J.is_string(J.field(v, "$.table")), F.lit("no_table"))
              .when(~J.is_object(J.field(v, "$.data")), F.lit("no_data")))
    return parsed.withColumn("reason", reason)


def rejected_changes(topic: DataFrame) -> DataFrame:
    return classify_changes(topic).where(F.col("reason").isNotNull()) \
        .select("topic_offset", "received_at", "reason", "payload")


def kept_changes(topic: DataFrame) -> DataFrame:
    """Cleaned changes: source table, type as received, lookup type and data as a text map.

    ``commit_s`` (epoch seconds) and ``xid`` give the order of commits in the source database.
    """
    v = F.col("v")
    kept = classify_changes(topic).where(F.col("reason").isNull())
    change_type = J.loose_text(J.field(v, "$.type"))
    return kept.select(
        "topic_offset", "received_at",
        J.integer(J.field(v, "$.ts")).alias("commit_s"), J.integer(J.field(v, "$.xid")).alias("xid"),
        J.text(J.field(v, "$.table")).alias("source_table"),
        change_type.alias("change_type"),
        F.when(change_type == "bootstrap-insert", F.lit("insert")).otherwise(change_type).alias("lookup_type"),
        J.as_text_map(J.field(v, "$.data")).alias("data"),
        J.object_map(J.field(v, "$.data")).alias("typed_data"))


def clean_rules(rules: DataFrame) -> DataFrame:
    """One rule per (source table, operation) and period; the table promises duplicates are copies.

    Rules may have a period of validity, ``valid_from`` (included) to ``valid_to`` (excluded); null or absent is open.
    """
    for bound in ("valid_from", "valid_to"):
        if bound not in rules.columns:
            rules = rules.withColumn(bound, F.lit(None).cast("timestamp"))
    return rules.dropDuplicates(["source_table", "operate_type", "valid_from"])


def replace_rules(rules: DataFrame, following: DataFrame, at: Column) -> DataFrame:
    """A rule table with its history: ``following`` replaces all rules in force at the instant ``at``."""
    rules = clean_rules(rules).where(F.col("valid_from").isNull() | (F.col("valid_from") < at))
    ended = F.when(F.col("valid_to") < at, F.col("valid_to")).otherwise(at)
    return rules.withColumn("valid_to", ended).unionByName(
        clean_rules(following).withColumn("valid_from", at).withColumn("valid_to", F.lit(None).cast("timestamp")))


def match_rules(changes: DataFrame, rules: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the sink fields of the rule in force when each change was received (rules are a small, size-checked broadcast)."""
    r = broadcast_if_small(clean_rules(rules).select(
        F.col("source_table").alias("_rt"), F.col("operate_type").alias("_rop"), F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"), "sink_type", "sink_table", column_list("sink_columns").alias("sink_columns")))
    cond = (changes["source_table"] == r["_rt"]) & (changes["lookup_type"] == r["_rop"]) & \
        (r["_from"].isNull() | (changes["received_at"] >= r["_from"])) & \
        (r["_to"].isNull() | (changes["received_at"] < r["_to"]))
    return changes.join(r, cond, how).drop("_from", "_to")


def column_list(sink_columns: str) -> Column:
    """A rule's comma list as an array (exact, untrimmed); null if it is null or empty, which keeps all columns."""
    return F.when(F.col(sink_columns) != "", F.split(sink_columns, ","))


def prune_columns(data: Column, wanted: Column) -> Column:
    """Keep the keys listed in the array ``wanted``; null keeps all."""
    return F.when(wanted.isNull(), data).otherwise(F.map_filter(data, lambda k, _: F.array_contains(wanted, k)))


def route(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Routed changes: target 'fact' or 'dim', the sink table and the pruned data.

    ``payload`` is the pruned data with the JSON types it came with, so that a fact's sink table, with the
    change's ``topic_offset`` and ``received_at``, is a topic again.
    """
    m = match_rules(changes, rules)
    target = F.lit(None).cast("string")
    for sink_type, name in ROUTED_TARGETS.items():
        target = F.when(F.col("sink_type") == sink_type, F.lit(name)).otherwise(target)
    return m.withColumn("target", target).where(F.col("target").isNotNull()).select(
        "topic_offset", "target", "sink_table", "source_table", "change_type",
        prune_columns(F.col("data"), F.col("sink_columns")).alias("data"),
        F.to_json(prune_columns(F.col("typed_data"), F.col("sink_columns")), {"ignoreNullFields": "false"}).alias("payload"),
        "received_at")


def route_audit(changes: DataFrame, rules: DataFrame) -> DataFrame:
    m = match_rules(changes, rules, "left")
    outcome = (F.when(F.col("_rt").isNull(), F.lit("no_rule"))
               .when(F.col("sink_type") == "kafka", F.lit("fact"))
               .when(F.col("sink_type") == "hbase", F.lit("dim"))
               .otherwise(F.lit("other_sink")))
    return m.groupBy("source_table", "change_type", outcome.alias("outcome")).agg(F.count("*").alias("changes"))


def dim_table_specs(rules: DataFrame) -> DataFrame:
    """Dimension tables the rules call for: columns, key (default 'id') and table options."""
    r = clean_rules(rules).where((F.col("sink_type") == "hbase") & (F.col("operate_type") == "insert")) \
        .dropDuplicates(["source_table", "sink_table", "sink_columns", "sink_pk", "sink_extend"])
    cols = F.when(F.col("sink_columns").isNull() | (F.col("sink_columns") == ""), F.array().cast("array<string>")) \
        .otherwise(F.split("sink_columns", ","))
    pk = F.when(F.col("sink_pk").isNull() | (F.col("sink_pk") == ""), F.lit("id")).otherwise(F.col("sink_pk"))
    return r.select("sink_table", cols.alias("columns"), pk.alias("pk"), F.col("sink_extend").alias("extend"))


# -- keyed last-write-wins merges ------------------------------------------------------------

def snapshot_cells(snapshot: DataFrame, table: str, key: str = "id") -> DataFrame:
    """A table's rows as (table, key, column, value, seq) cells that precede every change."""
    pairs = F.create_map(*[x for c in snapshot.columns for x in (F.lit(c), F.col(c).cast("string"))])
    return snapshot.select(F.lit(table).alias("table"), F.col(key).cast("string").alias("key"),
                           F.explode(pairs).alias("column", "value")) \
        .select("table", "key", "column", "value", F.lit(-1).cast("bigint").alias("seq"),
                F.lit("insert").alias("change_type"))


def change_cells(changes: DataFrame, table_col: str = "sink_table", seq_col: str = "topic_offset",
                 key_field: str = "id") -> DataFrame:
    """Changes as cells keyed by the data's integral id as decimal text; changes without id are skipped."""
    keyed = changes.select(
        F.col(table_col).alias("table"),
        F.col("data").getItem(key_field).try_cast("bigint").cast("string").alias("key"),
        F.col(seq_col).alias("seq"), "change_type", "data")
    keyed = keyed.where(F.col("key").isNotNull())
    return keyed.select("table", "key", F.explode("data").alias("column", "value"), "seq", "change_type")


def without_deleted(cells: DataFrame, revived_by: tuple[str, ...]) -> DataFrame:
    """Cells that outlive their row's last delete: those from the first later change of a type in ``revived_by`` on."""
    row = ["table", "key"]
    deleted = cells.where("change_type = 'delete'").groupBy(*row).agg(F.max("seq").alias("_deleted"))
    revived = cells.where(F.col("change_type").isin(*revived_by)).join(deleted, row) \
        .where("seq > _deleted").groupBy(*row).agg(F.min("seq").alias("_revived"))
    return cells.join(deleted.join(revived, row, "left"), row, "left") \
        .where("_deleted is null or seq >= _revived").drop("_deleted", "_revived")


def last_write_wins(cells: DataFrame, revived_by: tuple[str, ...] | None = None, empty_is_null: bool = True) -> DataFrame:
    """Merge cells into rows: per (table, key, column) the value with the highest seq wins, null included.

    Without ``revived_by`` a delete is a change like any other.  With it a delete drops the row,
    until a later change of one of these types starts a new row.
    Returns (table, key, cols, seqs) with ``cols`` holding the non-null values.
    """
    if revived_by:
        cells = without_deleted(cells, revived_by)
    value = F.nullif("value", F.lit("")) if empty_is_null else F.col("value")
    winners = cells.groupBy("table", "key", "column").agg(F.max(F.struct("seq", value.alias("value"))).alias("w"))
    entry = F.when(F.col("w.value").isNotNull(), F.struct(F.col("column").alias("k"), F.col("w.value").alias("v")))
    written = F.struct(F.col("column").alias("k"), F.col("w.seq").alias("v"))
    return winners.groupBy("table", "key").agg(F.map_from_entries(F.collect_list(entry)).alias("cols"),
                                               F.map_from_entries(F.collect_list(written)).alias("seqs"))


def with_deletes(merged: DataFrame, cells: DataFrame) -> DataFrame:
    """Merged rows with ``deleted``, the last delete of their key; keys left without a row have null ``cols``."""
    deleted = cells.where("change_type = 'delete'").groupBy("table", "key").agg(F.max("seq").alias("deleted"))
    return merged.join(deleted, ["table", "key"], "full")


def delete_cells(rows: DataFrame) -> DataFrame:
    """The deletes kept by :func:`with_deletes` as cells."""
    return rows.where("deleted is not null").select(
        F.col("sink_table").alias("table"), F.col("id").alias("key"), F.lit("id").alias("column"),
        F.lit(None).cast("string").alias("value"), F.col("deleted").alias("seq"), F.lit("delete").alias("change_type"))


def snapshot_cells_from_maps(rows: DataFrame) -> DataFrame:
    """Merged rows (sink_table, id, cols, seqs) back as cells, each with the sequence that wrote it.

    Keeping every column's winning sequence (null values included) makes a
    later merge order-independent: a change replayed or delivered in a later
    batch still loses to a newer value already merged.
    """
    return rows.select(F.col("sink_table").alias("table"), F.col("id").alias("key"), "cols",
                       F.explode("seqs").alias("column", "seq")) \
        .select("table", "key", "column", F.col("cols").getItem(F.col("column")).alias("value"), "seq",
                F.lit("insert").alias("change_type"))


def merge_rows(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merged rows (sink_table, id, cols, seqs) after further change cells.

    Only rows that a change names are taken apart into cells; the others pass as they are.
    """
    named = changes.select(F.col("table").alias("sink_table"), F.col("key").alias("id")).distinct()
    cells = snapshot_cells_from_maps(current.join(named, ["sink_table", "id"], "left_semi"))
    merged = last_write_wins(cells.unionByName(changes)).withColumnsRenamed({"table": "sink_table", "key": "id"})
    return current.join(named, ["sink_table", "id"], "left_anti").unionByName(merged)


def dimension_rows(rows: DataFrame, table: str, columns) -> DataFrame:
    """One dimension's rows, with the listed columns, from merged (sink_table, id, cols) rows."""
    return rows.where(F.col("sink_table") == table).select(
        "id", *[F.col("cols").getItem(c).alias(c) for c in columns])
