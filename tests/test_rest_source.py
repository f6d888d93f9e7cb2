"""The paged REST data source on a recorded transport with injected failures (no network)."""

import json
import os

import pytest

from ordersmith.plans.crawl import extract_all, extract_resource
from ordersmith.sources import rest_api


def _record(scratch, resource, skip, records, total, failures=None):
    folder = os.path.join(scratch, "pages", resource)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"{skip}.json"), "w", encoding="utf-8") as f:
        json.dump({resource: records, "total": total, "skip": skip}, f)
    if failures:
        with open(os.path.join(folder, f"{skip}.fail"), "w", encoding="utf-8") as f:
            f.write(failures)


def _options(scratch, **extra):
    return {"transport": f"dir:{os.path.join(scratch, 'pages')}", "page_size": "2", "backoff": "0.01",
            "pages_per_partition": "1", **extra}


def test_two_pages_give_one_snapshot(spark, scratch):
    # Made-up carts: two pages of one record each, page size 1.
    _record(scratch, "carts", 0, [{"id": 1, "userId": 5, "products": []}], 2)
    _record(scratch, "carts", 1, [{"id": 2, "userId": 6, "products": []}], 2)
    rest_api.register(spark)
    df = spark.read.format("shop_api").options(**_options(scratch, page_size="1")).option("resource", "carts").load()
    assert sorted((r["skip"], r["id"]) for r in df.collect()) == [(0, 1), (1, 2)]


def test_retries_short_pages_and_ranges(spark, scratch):
    _record(scratch, "users", 0, [{"id": i, "firstName": "A", "lastName": "B", "email": None} for i in (1, 2)], 5,
            failures="503,timeout")
    _record(scratch, "users", 2, [{"id": 3, "firstName": "A", "lastName": "B", "email": "x"}], 5)
    _record(scratch, "users", 3, [{"id": i, "firstName": "Ü", "lastName": "B", "email": "x"} for i in (4, 5)], 5)
    rest_api.register(spark)
    df = spark.read.format("shop_api").options(**_options(scratch)).option("resource", "users").load()
    got = sorted((r["skip"] + r["record_index"], r["id"]) for r in df.collect())
    assert got == [(0, 1), (1, 2), (2, 3), (3, 4), (4, 5)]
    assert json.loads([r for r in df.collect() if r["id"] == 4][0]["record"])["firstName"] == "Ü"


def test_too_many_failures_fail_the_read(spark, scratch):
    _record(scratch, "products", 0, [{"id": 1, "title": "t", "category": "c", "price": 1.0}], 1,
            failures="429,500,502,504")
    rest_api.register(spark)
    with pytest.raises(Exception):
        spark.read.format("shop_api").options(**_options(scratch)).option("resource", "products").load().collect()


def test_extract_validates_before_writing(spark, scratch):
    _record(scratch, "carts", 0, [{"id": 1, "userId": 5, "products": []}, {"id": 2, "userId": None, "products": []}], 2)
    _record(scratch, "users", 0, [{"id": 1, "firstName": "A", "lastName": "B", "email": "e"},
                                  {"id": 1, "firstName": "C", "lastName": "D", "email": "f"}], 2)
    out = os.path.join(scratch, "raw")
    with pytest.raises(Exception):
        extract_all(spark, _options(scratch), out)
    written = spark.read.parquet(os.path.join(out, "raw"))
    assert {r["resource"] for r in written.select("resource").distinct().collect()} == {"carts"}
    assert sorted(r["record_pos"] for r in written.collect()) == [0, 1]
    manifest = spark.read.parquet(os.path.join(out, "manifests", "raw")).collect()
    assert [(m["resource"], m["record_count"]) for m in manifest] == [("carts", 2)]
    with pytest.raises(ValueError):
        extract_resource(spark, "orders", _options(scratch), out)
