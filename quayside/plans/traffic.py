"""Traffic jobs over the behaviour-log topic.

Every function takes a session and the folder holding the input tables and
returns the job's result as a DataFrame, built from ``app_log`` (and the
province dimension where labelled).  Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions import time as TM
from quayside.operators import behaviour_log as BL
from quayside.operators import visitor_stats as VS
from quayside.operators import visits as V
from quayside.operators.joins import broadcast_if_small, top_k_per_group
from quayside.session import ensure_settings
from quayside.sources.tables import read_table, read_topic

BOUNCE_TIMEOUT_30MIN_MS = 1_800_000
LATE_DELAY_MS = 10_000


def app_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The behaviour-log topic."""
    ensure_settings(spark)
    return read_topic(spark, base_dir, "app_log")


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted lines (parsed once into a stage table) with the repaired new-visitor flag."""
    return BL.staged_lines(app_log(spark, base_dir))


# -- cleaning and splitting ------------------------------------------------------------------

def log_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launch, page and impression records (kind, offset, position, device, new flag, page, ts, item)."""
    return BL.split_records(lines(spark, base_dir))


def log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that cannot be processed, with the first reason that applies."""
    return BL.rejected_lines(app_log(spark, base_dir)).select("topic_offset", "received_at", "reason")


def new_visitor_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each usable line's new-visitor claim and its repaired value (new only on the first claimed day)."""
    return lines(spark, base_dir).select("topic_offset", "mid", "day", "is_new_raw", "is_new")


def start_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """App launches with their entry point, loading and ad timings."""
    return BL.start_records(lines(spark, base_dir))


def page_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-launch line: device fields, page fields and the number of impressions."""
    return BL.page_records(lines(spark, base_dir))


def display_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per displayed item, tagged with the page it was shown on."""
    return BL.display_records(lines(spark, base_dir)).drop("day")


def session_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views that open a session (no previous page)."""
    return V.session_entries(lines(spark, base_dir))


def unique_visit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's first session entry of each UTC day."""
    return V.unique_visits(lines(spark, base_dir))


def bounce_detect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session entries with no further page view of the device within 10 seconds."""
    return V.bounces(lines(spark, base_dir), V.BOUNCE_TIMEOUT_MS)


def bounce_detect_30min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session entries with no further page view of the device within 30 minutes."""
    return V.bounces(lines(spark, base_dir), BOUNCE_TIMEOUT_30MIN_MS).select(
        "topic_offset", "mid", "ts", "day", "page_id")


def visitor_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unique visits, page views, sessions, bounces and time on page per 10-second window and visitor dimensions."""
    return VS.for_table(VS.visitor_stats(lines(spark, base_dir), window_ms=10_000))


def visitor_stats_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visitor statistics per UTC day."""
    return VS.for_table(VS.visitor_stats(lines(spark, base_dir), window_ms=TM.MS_PER_DAY))


def raw_log_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines verbatim with their arrival day (the streaming archive writes them as text per day)."""
    topic = app_log(spark, base_dir)
    dtype = dict(topic.dtypes)["received_at"]
    return topic.where(F.col("payload").isNotNull()).select(
        F.date_format(TM.received_day(F.col("received_at"), dtype), "yyyy-MM-dd").alias("dt"),
        "topic_offset", F.col("payload").alias("line"))


# -- daily reports ---------------------------------------------------------------------------

def hourly_active_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct devices and page views per UTC hour and channel."""
    pe = BL.page_events(lines(spark, base_dir))
    return (pe.groupBy(TM.instant(TM.floor_to(F.col("ts"), 3_600_000)).alias("hour_start"), "ch")
            .agg(F.countDistinct("mid").alias("devices"), F.count("*").alias("pv")))


def page_view_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page and day: views, devices, time on page and sessions started there."""
    pe = BL.page_events(lines(spark, base_dir))
    return pe.groupBy("day", "page_id").agg(
        F.count("*").alias("pv"), F.countDistinct("mid").alias("devices"),
        F.sum(F.coalesce("during_time", F.lit(0))).cast("bigint").alias("dur_sum"),
        F.count(F.when(V.is_entry(), 1)).alias("entries"))


def page_transition_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves from one page to the next per day, for path analysis."""
    pe = BL.page_events(lines(spark, base_dir)).where(~V.is_entry())
    return (pe.groupBy("day", F.col("last_page_id").alias("from_page"), F.col("page_id").alias("to_page"))
            .agg(F.count("*").alias("moves"), F.countDistinct("mid").alias("devices")))


def device_sessions_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device and day: sessions, pages and time on page, and the largest session."""
    return V.device_sessions_daily(lines(spark, base_dir))


PAGE_STEPS = (1, 2, 3, 5, 10, 20, 50)
SECOND_STEPS = (0, 10, 30, 60, 180, 600, 1800)


def session_length_histogram_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per day by page count and time on page, each counted under the largest step it reaches."""
    def step(value, steps: tuple[int, ...]):
        reached = F.filter(F.array(*map(F.lit, steps)), lambda lower: lower <= value)
        return F.coalesce(F.array_max(reached), F.lit(steps[0]))

    sessions = V.device_sessions(lines(spark, base_dir))
    return sessions.groupBy(TM.utc_day(F.col("entry_ts")).alias("day"), step(F.col("pages"), PAGE_STEPS).alias("pages_from"),
                            step(F.col("dur_sum") / 1000, SECOND_STEPS).alias("seconds_from")).agg(F.count("*").alias("sessions"))


def channel_daily_active(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel and day: active devices, new devices and launches."""
    ln = lines(spark, base_dir)
    return ln.groupBy("day", "ch").agg(
        F.countDistinct("mid").alias("active"),
        F.countDistinct(F.when(F.col("is_new") == "1", F.col("mid"))).alias("new_devices"),
        F.count(F.when(F.col("is_start"), 1)).alias("launches"))


def new_device_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort day of newly seen devices: how many came back the next day."""
    ln = lines(spark, base_dir)
    cohorts = BL.first_claim_days(ln)
    active = ln.select("mid", "day").distinct()
    next_day = active.select("mid", F.date_sub("day", 1).alias("first_day"), F.lit(True).alias("back"))
    joined = cohorts.join(next_day, ["mid", "first_day"], "left")
    return (joined.groupBy(F.col("first_day").alias("cohort_day"))
            .agg(F.count("*").alias("new_devices"), F.count("back").alias("retained"))
            .withColumn("rate", F.col("retained") / F.col("new_devices")))


def bounce_rate_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions, bounces and bounce rate per day and channel."""
    ln = lines(spark, base_dir)
    entries = V.session_entries(ln).select("day", "ch", F.lit(1).alias("s"), F.lit(0).alias("b"))
    bounced = V.bounces(ln, V.BOUNCE_TIMEOUT_MS).select("day", "ch", F.lit(0).alias("s"), F.lit(1).alias("b"))
    agg = entries.unionByName(bounced).groupBy("day", "ch").agg(
        F.sum("s").cast("bigint").alias("sessions"), F.sum("b").cast("bigint").alias("bounces"))
    return agg.withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))


def display_item_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions of each product per day and display type, with the pages they appeared on."""
    shows = BL.display_records(lines(spark, base_dir)).where(F.col("item_type") == "sku_id")
    return shows.groupBy("day", "item", "display_type").agg(
        F.count("*").alias("impressions"), F.countDistinct("topic_offset").alias("pages"))


def display_to_detail_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product and day: impressions and product-detail page views."""
    ln = lines(spark, base_dir)
    shows = (BL.display_records(ln).where(F.col("item_type") == "sku_id")
             .select("day", "item", F.lit(1).alias("imp"), F.lit(0).alias("det")))
    details = (BL.page_events(ln)
               .where((F.col("page_id") == "good_detail") & (F.col("page_item_type") == "sku_id"))
               .select("day", F.col("page_item").alias("item"), F.lit(0).alias("imp"), F.lit(1).alias("det")))
    return (shows.unionByName(details)
            .groupBy("day", "item").agg(F.sum("imp").cast("bigint").alias("impressions"),
                                        F.sum("det").cast("bigint").alias("detail_views")))


def launch_stats_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launches per day and entry point, with devices, mean loading time and ad skips."""
    starts = BL.start_records(lines(spark, base_dir)).withColumn("day", TM.utc_day(F.col("ts")))
    return starts.groupBy("day", "entry").agg(
        F.count("*").alias("launches"), F.countDistinct("mid").alias("devices"),
        F.avg("loading_time").cast("double").alias("avg_loading_ms"),
        F.count(F.when(F.col("open_ad_skip_ms") > 0, 1)).alias("ad_skips"))


def top_devices_daily(spark: SparkSession, base_dir: str, top_n: int = 10) -> DataFrame:
    """The busiest devices per day; a top-k report, so the limit is the feature."""
    pv = BL.page_events(lines(spark, base_dir)).groupBy("day", "mid").agg(F.count("*").alias("pv"))
    top = top_k_per_group(pv, ["day"], [F.desc("pv"), F.asc("mid")], top_n, key="mid")
    return top.select("day", "rank", "mid", "pv")


def search_keywords_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searches and searching devices per day and keyword (trimmed, lower-cased)."""
    pe = BL.page_events(lines(spark, base_dir)).where(F.col("page_item_type") == "keyword")
    kw = F.lower(F.regexp_replace(F.col("page_item"), r"(?U)^\s+|\s+$", ""))
    return (pe.withColumn("keyword", kw).where(F.col("keyword").isNotNull() & (F.col("keyword") != ""))
            .groupBy("day", "keyword").agg(F.count("*").alias("searches"),
                                           F.countDistinct("mid").alias("devices")))


def area_traffic_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views and devices per day and area, labelled with the province name."""
    pe = BL.page_events(lines(spark, base_dir))
    agg = pe.groupBy("day", "ar").agg(F.count("*").alias("pv"), F.countDistinct("mid").alias("devices"))
    provinces = read_table(spark, base_dir, "dim_base_province").select(
        F.col("id").alias("ar"), F.col("name").alias("province_name"))
    return agg.join(broadcast_if_small(provinces), "ar", "left").select("day", "ar", "province_name", "pv", "devices")


def version_adoption_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: each app version's devices and share of the day's active devices."""
    ln = lines(spark, base_dir).select("day", "vc", "mid")
    per_version = ln.groupBy("day", "vc").agg(F.countDistinct("mid").alias("devices"))
    per_day = ln.groupBy("day").agg(F.countDistinct("mid").alias("day_devices"))
    return (per_version.join(per_day, "day")
            .select("day", "vc", "devices", (F.col("devices") / F.col("day_devices")).alias("share")))


def error_lines_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client errors per day and error code: lines, devices and lines on pages."""
    ln = lines(spark, base_dir).where(F.col("has_err"))
    return ln.groupBy("day", "error_code").agg(
        F.count("*").alias("lines"), F.countDistinct("mid").alias("devices"),
        F.count(F.when(~F.col("is_start") & F.col("has_page"), 1)).alias("page_lines"))


def late_log_audit(spark: SparkSession, base_dir: str, delay_ms: int = LATE_DELAY_MS,
                   block: int = 1 << 20) -> DataFrame:
    """Lines whose ts is more than ``delay_ms`` behind the largest ts seen before them in offset order.

    The running maximum is computed in two levels so no task scans the whole
    topic: per block of offsets a maximum (an aggregate), a running maximum
    over the small block table, and a running maximum inside each block.
    """
    acc = BL.accepted_lines(app_log(spark, base_dir)).select(
        "topic_offset", "mid", "ts", F.floor(F.col("topic_offset") / F.lit(block)).alias("blk"))
    block_max = acc.groupBy("blk").agg(F.max("ts").alias("bmax"))
    carried = block_max.select(
        "blk", F.max("bmax").over(Window.orderBy("blk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("carry"))
    inner = Window.partitionBy("blk").orderBy("topic_offset").rowsBetween(Window.unboundedPreceding, -1)
    marked = acc.withColumn("local", F.max("ts").over(inner)).join(carried, "blk", "left")
    high = F.greatest("local", "carry")
    return (marked.withColumn("high", high)
            .where(F.col("high").isNotNull() & (F.col("ts") < F.col("high") - F.lit(delay_ms)))
            .select("topic_offset", "mid", "ts", (F.col("high") - F.col("ts")).alias("behind_ms")))


# -- approximate dashboards ------------------------------------------------------------------

def approx_daily_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct devices per day and channel (HyperLogLog++, 1% standard error)."""
    ln = lines(spark, base_dir)
    return ln.groupBy("day", "ch").agg(F.hll_sketch_estimate(F.hll_sketch_agg("mid", 14)).cast("double").alias("devices_est"))


def approx_page_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of time on page per page."""
    pe = BL.page_events(lines(spark, base_dir)).where(F.col("during_time").isNotNull())
    q = F.percentile_approx("during_time", [0.5, 0.9, 0.99], 10_000)
    return (pe.groupBy("page_id").agg(F.count("*").alias("pv"), q.alias("q"))
            .select("page_id", "pv", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"), F.col("q")[2].cast("double").alias("p99")))


def approx_top_display_items(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Items above ``share`` of a day's impressions, with their impression counts.

    Per-(day, item) counts are partial aggregates whose size is bounded by
    the catalogue, so the counts are exact and the thresholds hold exactly.
    """
    shows = BL.display_records(lines(spark, base_dir)).select("day", "item")
    per_item = shows.groupBy("day", "item").agg(F.count("*").alias("n"))
    per_day = per_item.groupBy("day").agg(F.sum("n").alias("day_n"))
    return (per_item.join(per_day, "day").where(F.col("n") > F.col("day_n") * F.lit(share))
            .select("day", "item", F.col("n").cast("double").alias("impressions_est")))


def device_user_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices and logged-in users joined into connected identity groups."""
    from quayside.operators.identity import device_user_groups as groups
    return groups(lines(spark, base_dir))
