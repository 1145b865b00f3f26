"""Behaviour-log cleaning and splitting.

A log line is a JSON object with ``common`` (device fields), ``ts`` (epoch
ms) and either ``start`` (an app launch) or ``page`` (a page view, possibly
with a ``displays`` array of impressions).  The steps here:

* :func:`classify_lines` parses each line once and gives the first reason
  it cannot be used (or null);
* :func:`accepted_lines` extracts the typed fields of usable lines;
* :func:`repair_new_visitor` rewrites the client's ``is_new`` claim so a
  device is new only on the first day it claimed so;
* :func:`start_records`, :func:`page_records`, :func:`display_records` and
  :func:`split_records` split the lines into launch, page-view and
  impression records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import json as J
from quayside.functions import time as TM

# The parts of a line that its typed fields are read from.
LINE_PARTS = """struct<
    common: struct<mid: variant, is_new: variant, ch: variant, vc: variant, ar: variant, uid: variant>, start: variant,
    page: struct<page_id: variant, last_page_id: variant, during_time: variant, item: variant, item_type: variant>,
    displays: variant, actions: variant, err: struct<error_code: variant>>"""
START_INTEGERS = ("loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms")
# Typed columns of a usable line (everything but the raw text and the parsed variant).
LINE_COLUMNS = ("topic_offset", "received_at", "ts", "day", "mid", "is_new_raw", "ch", "vc", "ar", "uid",
                "is_start", "entry") + START_INTEGERS + (
    "has_page", "page_id", "last_page_id", "during_time", "page_item", "page_item_type", "displays",
    "has_err", "error_code")


def classify_lines(topic: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``v`` (parsed payload), ``ts`` and ``reason`` (null when the line is usable)."""
    parsed = J.with_parsed(topic, keep=["topic_offset", "received_at", "payload", *keep])
    v = F.col("v")
    common = J.field(v, "$.common")
    mid = J.field(v, "$.common.mid")
    ts = J.integer_or_digits(J.field(v, "$.ts"))
    reason = (F.when(J.blank(F.col("payload")), F.lit("empty"))
              .when(~J.is_object(v), F.lit("malformed"))
              .when(~J.is_object(common), F.lit("no_common"))
              .when(~J.is_string(mid) | (J.text(mid) == ""), F.lit("no_mid"))
              .when(ts.isNull(), F.lit("no_ts")))
    return parsed.select("*", ts.alias("ts"), reason.alias("reason"))


def rejected_lines(topic: DataFrame) -> DataFrame:
    """Lines that cannot be processed, with the first reason that applies."""
    return refused(classify_lines(topic))


def refused(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("topic_offset", "received_at", "reason", "payload")


def accepted_lines(topic: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable lines with their typed fields (``is_new_raw`` is the client's claim).

    ``keep`` names extra columns of the topic to carry along.
    """
    return typed_lines(classify_lines(topic, keep), keep)


def typed_lines(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The usable ones of classified lines with their typed fields."""
    lines = J.with_parts(classified.where(F.col("reason").isNull()), "v", LINE_PARTS, "parts")

    def s(path: str) -> Column:
        return J.loose_text(F.col(f"parts.{path}"))

    start = F.col("parts.start")
    return lines.select(
        "topic_offset", "received_at", "ts",
        TM.utc_day(F.col("ts")).alias("day"),
        s("common.mid").alias("mid"),
        s("common.is_new").alias("is_new_raw"),
        s("common.ch").alias("ch"),
        s("common.vc").alias("vc"),
        s("common.ar").alias("ar"),
        s("common.uid").alias("uid"),
        F.coalesce(F.size(J.object_map(start)) > 0, F.lit(False)).alias("is_start"),
        start.alias("start"),
        J.loose_text(J.field(start, "$.entry")).alias("entry"),
        *[J.integer(J.field(start, f"$.{c}")).alias(c) for c in START_INTEGERS],
        F.col("parts.page").isNotNull().alias("has_page"),
        s("page.page_id").alias("page_id"),
        s("page.last_page_id").alias("last_page_id"),
        J.integer(F.col("parts.page.during_time")).alias("during_time"),
        s("page.item").alias("page_item"),
        s("page.item_type").alias("page_item_type"),
        J.array_items(F.col("parts.displays")).alias("displays"),
        J.array_items(F.col("parts.actions")).alias("actions"),
        F.col("parts.err").isNotNull().alias("has_err"),
        J.integer(F.col("parts.err.error_code")).alias("error_code"),
        "v", "payload", *keep,
    )


def first_claim_days(lines: DataFrame) -> DataFrame:
    """Per device, the earliest day of a line claiming ``is_new = "1"``.

    A partial (map-side) aggregate, so a device with a huge share of the
    log costs one row per task before the shuffle.
    """
    return (lines.where(F.col("is_new_raw") == "1")
            .groupBy("mid").agg(F.min("day").alias("first_day")))


def repair_new_visitor(lines: DataFrame, first_days: DataFrame | None = None) -> DataFrame:
    """Add ``first_day``, by default from :func:`first_claim_days`, and the repaired ``is_new``.

    A claim of "1" on any day but the device's first claimed day becomes
    "0"; other values are kept.  The per-device table joins back on ``mid``;
    adaptive execution turns it into a broadcast when it is small and splits
    the partition of a hot device otherwise.
    """
    repaired = lines.join(first_claim_days(lines) if first_days is None else first_days, "mid", "left")
    is_new = F.when((F.col("is_new_raw") == "1") & (F.col("day") != F.col("first_day")), F.lit("0")) \
        .otherwise(F.col("is_new_raw"))
    return repaired.withColumn("is_new", is_new)


def repaired_lines(topic: DataFrame) -> DataFrame:
    return repair_new_visitor(accepted_lines(topic))


def staged_lines(topic: DataFrame) -> DataFrame:
    """Usable lines parsed once and written as a compact stage table, then repaired.

    Every log job reads the staged columns (the new-visitor repair alone
    reads them twice), so the raw JSON is parsed exactly once per job.
    """
    from quayside.sinks.files import materialize

    return repair_new_visitor(materialize(accepted_lines(topic).select(*LINE_COLUMNS), "log-lines"))


def start_records(lines: DataFrame, *further: Column | str) -> DataFrame:
    """App launches: lines whose ``start`` is an object with at least one key."""
    return lines.where(F.col("is_start")).select(
        "topic_offset", "mid", "is_new", "ch", "vc", "ar", "ts", "entry", *START_INTEGERS, *further)


def page_lines(lines: DataFrame) -> DataFrame:
    """Every usable line that is not a launch, with or without a ``page`` object."""
    return lines.where(~F.col("is_start"))


def page_records(lines: DataFrame, *further: Column | str) -> DataFrame:
    return page_lines(lines).select(
        "topic_offset", "mid", "is_new", "ch", "vc", "ar", "ts", "has_page", "page_id",
        "last_page_id", "during_time",
        F.coalesce(F.size("displays"), F.lit(0)).cast("int").alias("display_count"), *further)


def page_events(lines: DataFrame) -> DataFrame:
    """Page lines that carry a ``page`` object: the page views."""
    return page_lines(lines).where(F.col("has_page"))


def display_records(lines: DataFrame) -> DataFrame:
    """One impression per element of a page line's ``displays`` array.

    The record carries the line's ``page_id`` (replacing any inside the
    element) and ``day``; it has no ``ts`` or device fields of its own.
    """
    exploded = page_lines(lines).where(F.size("displays") > 0).select(
        "topic_offset", "page_id", "day", "ts", F.posexplode("displays").alias("pos", "e"))
    e = F.col("e")
    return exploded.select(
        "topic_offset",
        (F.col("pos") + 1).cast("int").alias("item_pos"),
        "page_id",
        J.loose_text(J.field(e, "$.display_type")).alias("display_type"),
        J.loose_text(J.field(e, "$.item")).alias("item"),
        J.loose_text(J.field(e, "$.item_type")).alias("item_type"),
        J.integer(J.field(e, "$.order")).alias("display_order"),
        J.integer(J.field(e, "$.pos_id")).alias("pos_id"),
        "day",
    )


def split_records(lines: DataFrame) -> DataFrame:
    """Launch, page and impression records as one table keyed by (topic_offset, item_pos)."""
    common = ["topic_offset", "item_pos", "mid", "is_new", "page_id", "ts", "item"]
    starts = lines.where(F.col("is_start")).select(
        F.lit("start").alias("kind"), "topic_offset", F.lit(0).alias("item_pos"), "mid", "is_new",
        "page_id", "ts", F.lit(None).cast("string").alias("item"))
    pages = page_lines(lines).select(
        F.lit("page").alias("kind"), "topic_offset", F.lit(0).alias("item_pos"), "mid", "is_new",
        "page_id", "ts", F.lit(None).cast("string").alias("item"))
    shows = display_records(lines).select(
        F.lit("display").alias("kind"), "topic_offset", "item_pos",
        F.lit(None).cast("string").alias("mid"), F.lit(None).cast("string").alias("is_new"),
        "page_id", F.lit(None).cast("bigint").alias("ts"), "item")
    return starts.unionByName(pages).unionByName(shows).select("kind", *common)


def rewritten_payload(lines: DataFrame) -> Column:
    """The line's JSON with only ``common.is_new`` replaced by the repaired value.

    Unknown keys survive because the object is rebuilt from its own map of
    variants; when the line has no ``is_new`` and the repair kept null, the
    original text is forwarded.
    """
    top = J.object_map(F.col("v"))
    common = J.object_map(J.field(F.col("v"), "$.common"))
    new_common = F.map_concat(
        F.map_filter(common, lambda k, _: k != "is_new"),
        F.create_map(F.lit("is_new"), F.col("is_new").cast("variant")))
    new_top = F.transform_values(
        top, lambda k, x: F.when(k == "common", F.to_variant_object(new_common)).otherwise(x))
    return F.when(F.col("is_new").isNull() & F.col("is_new_raw").isNull(), F.to_json(F.col("v"))) \
        .otherwise(F.to_json(new_top))
