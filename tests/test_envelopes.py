"""Envelope snapshot files and required columns."""

import json
import os

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ordersmith.sources.envelopes import EnvelopeError, MissingColumnsError, read_envelopes, require_columns

PRODUCT = StructType([
    StructField("id", LongType()), StructField("title", StringType()),
    StructField("category", StringType()), StructField("price", DoubleType()),
])


def _write(folder, name, payload):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        json.dump(payload, f, indent=2)


def test_envelope_records_keep_their_order(spark, scratch):
    folder = os.path.join(scratch, "snap")
    _write(folder, "a.json", {"resource": "products", "record_count": 2,
                              "records": [{"id": 2, "title": "B", "category": "x", "price": 1.5, "extra": 1},
                                          {"id": 1, "title": "A", "category": None, "price": 2.0}]})
    rows = read_envelopes(spark, folder, PRODUCT).orderBy("record_pos").collect()
    assert [(r["resource"], r["record_pos"], r["id"], r["category"]) for r in rows] == [
        ("products", 0, 2, "x"), ("products", 1, 1, None)]


def test_envelope_without_a_records_list_is_rejected(spark, scratch):
    folder = os.path.join(scratch, "bad")
    _write(folder, "b.json", {"resource": "orders", "records": {"id": 1}})
    with pytest.raises(EnvelopeError):
        read_envelopes(spark, folder, PRODUCT).collect()


def test_required_columns(spark):
    df = spark.createDataFrame([(1, (None,))], "id long, address struct<city:string>")
    require_columns(df, ["id", "address.city"])
    with pytest.raises(MissingColumnsError):
        require_columns(df, ["id", "firstName", "address.street"])
    arr = spark.createDataFrame([(1, [(2,)])], "id long, products array<struct<id:long>>")
    require_columns(arr, ["products.id"])
