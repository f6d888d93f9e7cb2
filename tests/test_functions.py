"""Column expressions against worked vectors."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordersmith.functions import (
    collapse_whitespace,
    email_domain,
    iso_date,
    iso_instant,
    lower_email,
    order_timestamp,
    payment_details,
    r2,
    r4,
    shipping_cost,
    signup_gap_days,
    stable_hash,
    strip_whitespace,
)


def one(spark, expr, schema="x double", rows=((0.0,),)):
    return spark.createDataFrame(list(rows), schema).select(expr.alias("v")).collect()


def test_rounding_is_half_even_on_the_scaled_double(spark):
    rows = [(0.125,), (0.545,), (1.015,), (2.675,), (13 / 160,), (-0.125,), (None,)]
    got = [r["v"] for r in one(spark, r2(F.col("x")), rows=rows)]
    assert got == [0.12, 0.55, 1.01, 2.68, 0.08, -0.12, None]
    assert one(spark, r4(F.col("x")), rows=[(13 / 160,)])[0]["v"] == 0.0812


def test_stable_hash_vectors(spark):
    df = spark.createDataFrame([(5, 9), (1, 10), (2, 10)], "o long, c long")
    got = [r["h"] for r in df.select(stable_hash("order_ts", F.col("o"), F.col("c")).alias("h")).collect()]
    assert got[0] == 1857129290


def test_order_timestamp_and_payment(spark):
    df = spark.createDataFrame([(5, 9), (1, 10), (2, 10)], "o long, c long")
    rows = df.select(
        order_timestamp(F.col("o"), F.col("c")).alias("ts"), payment_details(F.col("o"), F.col("c")).alias("p")
    ).collect()
    assert rows[0]["ts"] == dt.datetime(2025, 6, 15, 1, 9)
    assert rows[1]["ts"] == dt.datetime(2025, 4, 5, 16, 18)
    assert (rows[1]["p"]["payment_method"], rows[1]["p"]["transaction_id"]) == ("cash_on_delivery", "TXN-76921712")
    assert (rows[2]["p"]["payment_method"], rows[2]["p"]["transaction_id"]) == ("card", "TXN-61275991")
    assert rows[2]["ts"] == dt.datetime(2025, 12, 20, 7, 13)
    assert all(r["p"]["payment_status"] == "paid" for r in rows)


def test_signup_gap(spark):
    df = spark.createDataFrame([(10,)], "c long")
    assert df.select(signup_gap_days(F.col("c")).alias("g")).first()["g"] == 225


@pytest.mark.parametrize("items,gross,expected", [(3, 299.99, 6.49), (3, 300.0, 0.0), (1, 25.0, 5.49), (0, 0.0, 4.99)])
def test_shipping_rule(spark, items, gross, expected):
    df = spark.createDataFrame([(items, gross)], "i long, g double")
    assert df.select(shipping_cost(F.col("i"), F.col("g")).alias("s")).first()["s"] == expected


def test_name_and_email_normalisation(spark):
    # Names padded with tabs, ideographic spaces and separator control characters (made up for the test).
    rows = [(" Ava\t ", "　Stone\x1f", "AVA@Example.COM "), (None, None, None), ("Li  Na", "Wu", "no-at-sign")]
    df = spark.createDataFrame(rows, "f string, l string, e string")
    got = df.select(
        collapse_whitespace(F.col("f"), F.col("l")).alias("name"),
        strip_whitespace(F.col("f")).alias("stripped"),
        lower_email(F.col("e")).alias("email"),
        email_domain(lower_email(F.col("e"))).alias("domain"),
    ).collect()
    assert got[0]["name"] == "Ava Stone" and got[0]["stripped"] == "Ava"
    assert got[0]["email"] == "ava@example.com " and got[0]["domain"] == "example.com "
    assert (got[1]["name"], got[1]["stripped"], got[1]["email"], got[1]["domain"]) == ("", "", "", "")
    assert got[2]["name"] == "Li Na Wu" and got[2]["domain"] == "no-at-sign"


def test_iso_parsing_is_strict(spark):
    rows = [
        ("2025-04-01T16:00:00+05:30",), ("2025-04-01T10:30:00Z",), ("2025-04-01T10:30:00.250Z",),
        ("2025-04-01 10:30:00",), ("2025-02-30T00:00:00Z",), ("N/A",), (None,),
    ]
    df = spark.createDataFrame(rows, "t string")
    got = [r["v"] for r in df.select(iso_instant(F.col("t")).alias("v")).collect()]
    assert got[0] == dt.datetime(2025, 4, 1, 10, 30)
    assert got[1] == dt.datetime(2025, 4, 1, 10, 30)
    assert got[2] == dt.datetime(2025, 4, 1, 10, 30, 0, 250000)
    assert got[3:] == [None, None, None, None]
    dates = spark.createDataFrame([("2024-08-23",), ("2024-02-30",), ("2024-8-3",)], "d string")
    assert [r["v"] for r in dates.select(iso_date(F.col("d")).alias("v")).collect()] == [dt.date(2024, 8, 23), None, None]
