"""Column expressions on hand-built values, including malformed ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paddock.functions.columns import (
    clean_double,
    clean_int,
    concat_name,
    exact_avg_rounded,
    format_gap,
    format_lap_time,
    id_name,
    parse_instant,
)


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_instant_accepts_offsets_and_rejects_everything_else(spark):
    got = one_col(
        spark,
        [
            "2025-06-29T16:00:00+09:00",
            "2025-06-29T07:00:00.123456+00:00",
            "2025-06-29T07:00:00.5Z",
            "",
            "2025-06-29",
            "2025-06-29T07:00:00",
            "garbage",
            None,
        ],
        "string",
        parse_instant,
    )
    assert got[0] == dt.datetime(2025, 6, 29, 7, 0)
    assert got[1] == dt.datetime(2025, 6, 29, 7, 0, 0, 123456)
    assert got[2] == dt.datetime(2025, 6, 29, 7, 0, 0, 500000)
    assert got[3:] == [None] * 5


def test_clean_numbers_make_junk_null(spark):
    assert one_col(spark, ["12", " 7 ", "-3", "", "None", "NaN", "R", "1.0", "99999999999", None], "string", clean_int) == [
        12, 7, -3, None, None, None, None, None, None, None,
    ]
    assert one_col(spark, ["25", "12.5", "", "None", "NaN", "abc"], "string", clean_double) == [25.0, 12.5, None, None, None, None]


def test_lap_time_and_gap_formats(spark):
    assert one_col(spark, [119.9996, 59.5, 83.1234, 60.0, None], "double", format_lap_time) == [
        "2:00.000", "59.500", "1:23.123", "1:00.000", "-",
    ]
    assert one_col(spark, [0.0, 1.2345, 12.0, None], "double", format_gap) == ["LEADER", "+1.235", "+12.000", "-"]


def test_names(spark):
    df = spark.createDataFrame(
        [("kai_ardent_2", "ARD", "Kai", "Ardent"), ("solo", "SOL", None, "Solo"), ("alone", None, "Al", None)],
        "id string, code string, given string, family string",
    )
    rows = df.select(id_name("id", "code").alias("a"), concat_name("given", "family").alias("b")).collect()
    assert [r.a for r in rows] == ["Kai ARDENT 2", "SOL", "alone"]
    assert [r.b for r in rows] == ["Kai Ardent", " Solo", "Al "]


def test_exact_average_rounds_half_up_on_the_decimal_value(spark):
    df = spark.createDataFrame([(24.97,), (24.975,), (24.98,)], "x double")
    assert df.select(exact_avg_rounded("x", 2)).first()[0] == 24.98


def test_white_space_and_decimal_rounding(spark):
    from paddock.functions import columns

    row = spark.sql(r"select '\t5\n' as i, ' \t1.5 ' as d, 8.0125D as gap, 'kai_ardent_2' as id").select(
        columns.clean_int("i").alias("i"), columns.clean_double("d").alias("d"), columns.format_lap_time("gap").alias("gap"),
        columns.id_name("id", F.lit("KAI")).alias("name")).first()
    assert tuple(row) == (5, 1.5, "8.013", "Kai ARDENT 2")
