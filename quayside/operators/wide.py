"""Wide order and payment rows: interval joins plus dimension enrichment.

An order joins its lines when the line's event time lies within the
order's time +/- 5 s; a payment joins the wide rows of its order placed
between 30 minutes before and 5 seconds after it.  Each wide row is then
looked up in five dimensions (buyer, province, product, category,
trademark), all as left joins so a missing dimension row leaves nulls.

Lookups that depend only on the order (buyer and province) run on the
orders *before* the order-line join, which shuffles far fewer rows than
enriching every line afterwards; product, category and trademark lookups
run on the lines.  Small fixed catalogues are broadcast after a size
check; the buyer table grows with the business and is shuffle-joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import time as TM
from quayside.operators.joins import broadcast_if_small, interval_join

ORDER_LINE_RANGE_MS = (-5_000, 5_000)
PAYMENT_RANGE_MS = (-1_800_000, 5_000)

MONEY = "decimal(16,2)"
ORDER_WIDE_COLUMNS = [
    ("detail_id", "bigint"), ("order_id", "bigint"), ("sku_id", "bigint"), ("sku_num", "bigint"),
    ("province_id", "bigint"), ("user_id", "bigint"), ("spu_id", "bigint"), ("tm_id", "bigint"),
    ("category3_id", "bigint"), ("user_age", "int"),
    ("order_price", MONEY), ("total_amount", MONEY), ("activity_reduce_amount", MONEY),
    ("coupon_reduce_amount", MONEY), ("original_total_amount", MONEY), ("feight_fee", MONEY),
    ("split_feight_fee", MONEY), ("split_activity_amount", MONEY), ("split_coupon_amount", MONEY),
    ("split_total_amount", MONEY),
    ("sku_name", "string"), ("order_status", "string"), ("expire_time", "string"),
    ("create_time", "string"), ("operate_time", "string"), ("create_date", "string"),
    ("create_hour", "string"), ("province_name", "string"), ("province_area_code", "string"),
    ("province_iso_code", "string"), ("province_3166_2_code", "string"), ("user_gender", "string"),
    ("spu_name", "string"), ("tm_name", "string"), ("category3_name", "string"),
]
# Fields the wide row declares but no source fills.
UNFILLED = ("split_feight_fee", "spu_name", "expire_time", "operate_time", "create_date", "create_hour")

PAYMENT_WIDE_COLUMNS = (
    [("payment_id", "bigint"), ("subject", "string"), ("payment_type", "string"),
     ("payment_create_time", "string"), ("callback_time", "string")]
    + [c for c in ORDER_WIDE_COLUMNS
       if c[0] not in ("expire_time", "create_time", "operate_time", "create_date", "create_hour")]
    + [("order_create_time", "string")])


# The dimension tables in the order Dimensions takes them, with the columns it reads besides the id.
LOOKUPS = {
    "dim_user_info": ("gender", "birthday"),
    "dim_base_province": ("name", "area_code", "iso_code", "iso_3166_2"),
    "dim_sku_info": ("sku_name", "spu_id", "tm_id", "category3_id"),
    "dim_base_category3": ("name",),
    "dim_base_trademark": ("tm_name",),
}


class Dimensions:
    """The five lookup tables, read once per job (empty strings already null)."""

    def __init__(self, users: DataFrame, provinces: DataFrame, skus: DataFrame,
                 categories: DataFrame, trademarks: DataFrame):
        self.users = users.select(F.col("id").alias("_uid"), F.col("gender").alias("user_gender"),
                                  F.col("birthday").alias("_birthday"))
        self.provinces = broadcast_if_small(provinces.select(
            F.col("id").alias("_pid"), F.col("name").alias("province_name"),
            F.col("area_code").alias("province_area_code"), F.col("iso_code").alias("province_iso_code"),
            F.col("iso_3166_2").alias("province_3166_2_code")))
        self.skus = broadcast_if_small(skus.select(
            F.col("id").alias("_sid"), F.col("sku_name").alias("_dim_sku_name"),
            F.col("spu_id").alias("_spu_id"), F.col("tm_id").alias("_tm_id"),
            F.col("category3_id").alias("_category3_id")))
        self.categories = broadcast_if_small(categories.select(
            F.col("id").alias("_cid"), F.col("name").alias("category3_name")))
        self.trademarks = broadcast_if_small(trademarks.select(
            F.col("id").alias("_tid"), F.col("tm_name").alias("tm_name")))


def enrich_orders(orders: DataFrame, dims: Dimensions) -> DataFrame:
    """Buyer gender and age (at the order's date) and province labels; misses give nulls."""
    with_user = orders.join(dims.users, F.col("user_id").cast("string") == F.col("_uid"), "left")
    age = TM.whole_years(F.col("_birthday"), TM.date_part(F.col("create_time")))
    with_user = with_user.withColumn("user_age", age) \
        .withColumn("_user_hit", F.col("_uid").isNotNull()).drop("_uid", "_birthday")
    with_prov = with_user.join(dims.provinces, F.col("province_id").cast("string") == F.col("_pid"), "left")
    return with_prov.withColumn("_province_hit", F.col("_pid").isNotNull()).drop("_pid")


def enrich_lines(lines: DataFrame, dims: Dimensions) -> DataFrame:
    """Product, category and trademark lookups.

    A product hit replaces the line's ``sku_name`` with the catalogue's,
    even when that is null; a miss keeps the line's own name.
    """
    j = lines.join(dims.skus, F.col("sku_id").cast("string") == F.col("_sid"), "left")
    hit = F.col("_sid").isNotNull()
    j = j.select(
        *[c for c in lines.columns if c != "sku_name"],
        F.when(hit, F.col("_dim_sku_name")).otherwise(F.col("sku_name")).alias("sku_name"),
        F.col("_spu_id").try_cast("bigint").alias("spu_id"),
        F.col("_tm_id").try_cast("bigint").alias("tm_id"),
        F.col("_category3_id").try_cast("bigint").alias("category3_id"),
        hit.alias("_sku_hit"))
    j = j.join(dims.categories, F.col("category3_id").cast("string") == F.col("_cid"), "left") \
        .withColumn("_category3_hit", F.col("_cid").isNotNull()).drop("_cid")
    j = j.join(dims.trademarks, F.col("tm_id").cast("string") == F.col("_tid"), "left") \
        .withColumn("_trademark_hit", F.col("_tid").isNotNull()).drop("_tid")
    return j


def _order_side(orders: DataFrame) -> DataFrame:
    """Orders (possibly enriched) renamed for the order-line join."""
    return (orders.drop("topic_offset", "operate_time", "expire_time")
            .withColumnRenamed("id", "order_id").withColumnRenamed("create_ts", "order_ts"))


def _line_side(lines: DataFrame) -> DataFrame:
    """Lines (possibly enriched) renamed for the order-line join."""
    return (lines.drop("topic_offset")
            .withColumnRenamed("id", "detail_id").withColumnRenamed("order_id", "line_order_id")
            .withColumnRenamed("create_time", "line_create_time").withColumnRenamed("create_ts", "line_ts"))


def order_line_pairs(orders: DataFrame, lines: DataFrame, same_day: bool = False,
                     range_ms: tuple[int, int] = ORDER_LINE_RANGE_MS) -> DataFrame:
    """Order and line message pairs: the line's time within the order's time range.

    With ``same_day`` the condition is instead equal dates in the business
    times' first ten characters (the effective precision of a date-only
    parse of the time text).
    """
    o, l = _order_side(orders), _line_side(lines)
    if same_day:
        o = o.withColumn("_od", TM.date_part(F.col("create_time")))
        l = l.withColumn("_ld", TM.date_part(F.col("line_create_time")))
        cond = (o["order_id"] == l["line_order_id"]) & (o["_od"] == l["_ld"])
        return o.join(l, cond, "inner").drop("_od", "_ld")
    return interval_join(o, l, "order_id", "line_order_id", "order_ts", "line_ts", *range_ms)


def wide_rows(pairs: DataFrame) -> DataFrame:
    """Select the wide-row columns (plus the hidden ``order_ts``) from enriched pairs."""
    cols = []
    for name, dtype in ORDER_WIDE_COLUMNS:
        if name in UNFILLED:
            cols.append(F.lit(None).cast(dtype).alias(name))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    return pairs.select(*cols, "order_ts")


def payment_pairs(payments: DataFrame, wide: DataFrame,
                  range_ms: tuple[int, int] = PAYMENT_RANGE_MS) -> DataFrame:
    """Payments with the wide rows of their order placed in [pay - 1800 s, pay + 5 s]."""
    p = payments.select(
        F.col("id").alias("payment_id"), F.col("order_id").alias("pay_order_id"),
        F.col("user_id").alias("pay_user_id"), F.col("total_amount").alias("pay_total_amount"),
        "subject", "payment_type", F.col("create_time").alias("payment_create_time"), "callback_time",
        F.col("create_ts").alias("pay_ts"))
    return interval_join(p, wide, "pay_order_id", "order_id", "pay_ts", "order_ts", *range_ms)


def payment_wide_rows(pairs: DataFrame) -> DataFrame:
    overrides = {"order_id": "pay_order_id", "user_id": "pay_user_id", "total_amount": "pay_total_amount",
                 "order_create_time": "create_time"}
    return pairs.select(*[F.col(overrides.get(name, name)).cast(dtype).alias(name)
                          for name, dtype in PAYMENT_WIDE_COLUMNS])


def merge_wide(primary: DataFrame, other: DataFrame) -> DataFrame:
    """Fill null fields of wide rows from another wide row of the same line (``detail_id``).

    The other side is reduced to one row per line first (its smallest
    value per field), so the join never multiplies rows.
    """
    names = [n for n, _ in ORDER_WIDE_COLUMNS if n != "detail_id"]
    donor = other.groupBy("detail_id").agg(*[F.min(n).alias(f"_o_{n}") for n in names])
    j = primary.join(donor, "detail_id", "left")
    return j.select("detail_id", *[F.coalesce(F.col(n), F.col(f"_o_{n}")).alias(n) for n in names]) \
        .select(*[n for n, _ in ORDER_WIDE_COLUMNS])
