"""Order, line and payment jobs against their reference SQL at sf0.01."""

import pytest

from quayside.plans import sales, sales_sql
from tests.compare import assert_same

CASES = [
    ("order_info_typed", sales_sql.ORDER_INFO_TYPED),
    ("order_detail_typed", sales_sql.ORDER_DETAIL_TYPED),
    ("payment_info_typed", sales_sql.PAYMENT_INFO_TYPED),
    ("order_wide", sales_sql.ORDER_WIDE),
    ("order_wide_same_day", sales_sql.ORDER_WIDE_SAME_DAY),
    ("payment_wide", sales_sql.PAYMENT_WIDE),
    ("unmatched_order_lines", sales_sql.UNMATCHED_ORDER_LINES),
    ("unpaid_orders", sales_sql.UNPAID_ORDERS),
    ("orphan_payments", sales_sql.ORPHAN_PAYMENTS),
    ("dim_miss_counts", sales_sql.DIM_MISS_COUNTS),
    ("order_split_check", sales_sql.ORDER_SPLIT_CHECK),
    ("dim_key_lookup", sales_sql.DIM_KEY_LOOKUP),
    ("province_sales_daily", sales_sql.PROVINCE_SALES_DAILY),
    ("sku_sales_daily", sales_sql.SKU_SALES_DAILY),
    ("category_trademark_sales", sales_sql.CATEGORY_TRADEMARK_SALES),
    ("buyer_gender_age_daily", sales_sql.BUYER_GENDER_AGE_DAILY),
    ("top_skus_daily", sales_sql.TOP_SKUS_DAILY),
    ("payment_type_daily", sales_sql.PAYMENT_TYPE_DAILY),
    ("payment_latency_daily", sales_sql.PAYMENT_LATENCY_DAILY),
    ("new_buyers_daily", sales_sql.NEW_BUYERS_DAILY),
    ("order_window_stats", sales_sql.ORDER_WINDOW_STATS),
    ("user_purchase_summary", sales_sql.USER_PURCHASE_SUMMARY),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(sales, name)(spark, sf001)
    assert_same(df, sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_dirty_tables(spark, odd, name, sql):
    df = getattr(sales, name)(spark, odd)
    assert_same(df, sql, odd)


@pytest.mark.parametrize("topic,typed", [("order_info", sales.order_info_typed), ("order_detail", sales.order_detail_typed),
                                         ("payment_info", sales.payment_info_typed)])
def test_every_message_is_typed_or_in_quarantine(spark, odd, topic, typed):
    messages = spark.read.parquet(f"{odd}/{topic}.parquet")
    rejects = sales.keep_rejects(spark, odd, topic)
    assert rejects.count() + typed(spark, odd).count() == messages.count()
    assert rejects.join(messages, "topic_offset").where(~rejects["payload"].eqNullSafe(messages["payload"])).count() == 0
