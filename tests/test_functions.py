"""Column helpers on odd values: JSON types, text maps, times and the session time zone."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from quayside.functions import json as J
from quayside.functions import time as TM
from quayside.operators import behaviour_log as BL
from quayside.session import ensure_settings
from quayside.sources.tables import TOPIC_SCHEMA


def one(spark, payload, *cols):
    df = J.with_parsed(spark.createDataFrame([(payload,)], "payload string"))
    return df.select(*cols).first()


def test_json_types_are_told_apart(spark):
    payload = ('{"i": 12, "d": 12.0, "s": "12", "x": "1.5", "n": null, "o": {}, "a": [1], '
               '"m": 7.25, "big": 123456789012345678901, "b": true}')
    v = F.col("v")
    row = one(spark, payload,
              *[J.integer(J.field(v, f"$.{k}")).alias(f"int_{k}") for k in ("i", "d", "s", "n", "big")],
              *[J.integer_or_digits(J.field(v, f"$.{k}")).alias(f"ts_{k}") for k in ("i", "s", "x", "d")],
              *[J.text(J.field(v, f"$.{k}")).alias(f"text_{k}") for k in ("s", "i", "n")],
              *[J.money(J.field(v, f"$.{k}")).alias(f"money_{k}") for k in ("m", "i", "s")],
              *[J.is_object(J.field(v, f"$.{k}")).alias(f"obj_{k}") for k in ("o", "a", "s", "missing")])
    assert (row.int_i, row.int_d, row.int_s, row.int_n, row.int_big) == (12, None, None, None, None)
    assert (row.ts_i, row.ts_s, row.ts_x, row.ts_d) == (12, 12, None, None)
    assert (row.text_s, row.text_i, row.text_n) == ("12", None, None)
    assert (row.money_m, row.money_i, row.money_s) == (decimal.Decimal("7.25"), decimal.Decimal("12.00"), None)
    assert (row.obj_o, row.obj_a, row.obj_s, row.obj_missing) == (True, False, False, False)


def test_text_map_keeps_nested_values_as_json(spark):
    payload = '{"d": {"s": "x", "n": 1.50, "z": null, "o": {"k": [1, 2]}, "b": false}}'
    row = one(spark, payload, J.as_text_map(J.field(F.col("v"), "$.d")).alias("m"))
    assert row.m["s"] == "x" and float(row.m["n"]) == 1.5 and row.m["z"] is None
    assert row.m["o"] == '{"k":[1,2]}' and row.m["b"] == "false"


def test_duplicate_keys_keep_a_value_and_invalid_text_is_null(spark):
    df = J.with_parsed(spark.createDataFrame([('{"a": 1, "a": 2}',), ('{"a": ',), ("",)], "payload string"))
    rows = df.select(F.col("v").isNull().alias("bad")).collect()
    assert [r.bad for r in rows] == [False, True, True]


def test_time_labels_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        ms = F.lit(1_709_510_399_999)
        row = spark.range(1).select(
            TM.utc_day(ms).alias("day"), TM.utc_text(ms).alias("text"),
            TM.local_text_to_ms(F.lit("2024-03-04 08:00:00")).alias("local"),
            TM.date_part(F.lit("2024-03-04 23:59:59")).alias("part"),
            TM.whole_years(F.lit("2000-03-05"), F.lit(dt.date(2024, 3, 4))).alias("age"),
            TM.whole_years(F.lit("2000/03/05"), F.lit(dt.date(2024, 3, 4))).alias("bad_age")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.day == dt.date(2024, 3, 3) and row.text == "2024-03-03 23:59:59"
    assert row.local == 1_709_510_400_000 and row.part == dt.date(2024, 3, 4)
    assert row.age == 24 and row.bad_age is None


def test_fields_of_a_line_are_taken_out_in_one_pass(spark):
    # Made-up lines whose parts have other JSON types than usual.
    payloads = ['{"common": {"mid": "a", "ch": 5, "uid": null}, "ts": 1, "page": {}, "err": [1], "displays": {"x": 1}}',
                '{"common": {"mid": "b"}, "ts": 2, "page": "home", "start": {"entry": "icon", "loading_time": "9"}, "err": {"error_code": 7}}']
    lines = BL.accepted_lines(spark.createDataFrame([(i, None, p) for i, p in enumerate(payloads)], TOPIC_SCHEMA))
    fields = lines.select("mid", "ch", "uid", "has_page", "page_id", "displays", "is_start", "entry", "loading_time", "has_err", "error_code")
    assert [tuple(row) for row in fields.orderBy("mid").collect()] == [
        ("a", "5", None, True, None, None, False, None, None, False, None),
        ("b", None, None, False, None, None, True, "icon", None, True, 7)]
    plan = lines.select(*BL.LINE_COLUMNS)._jdf.queryExecution().optimizedPlan().toString()
    assert "$.page" not in plan and plan.count("struct<common") <= 1


def test_methods_too_long_for_the_jvm_compiler_are_avoided(spark):
    session = spark.newSession()
    ensure_settings(session)
    assert session.conf.get("spark.sql.codegen.hugeMethodLimit") == "8000"
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "9000")
    ensure_settings(session)
    assert session.conf.get("spark.sql.codegen.hugeMethodLimit") == "9000"
