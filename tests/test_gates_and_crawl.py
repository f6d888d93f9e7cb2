"""Quality gates and API-page parsing on small dirty inputs, checked row by row."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ordersmith.functions.derive import iso_date, iso_instant
from ordersmith.operators.checks import GateError, enforce, enforce_all
from ordersmith.plans import quality as Q
from ordersmith.plans.crawl import fetch_attempts, ingest_raw, missing_required_keys, required_key_coverage
from ordersmith.sources.api_pages import paged_scan, parsed_records
from tests import fixtures as fx

PAGES_SCHEMA = (
    "response_id bigint, run_id bigint, run_started_at timestamp, resource string, url string, skip bigint, "
    "limit bigint, attempt int, status int, error string, fetched_at timestamp, body string"
)
T0 = dt.datetime(2026, 4, 3, 1, 0)


def page(rid, run, resource, skip, body, status=200, attempt=1, minute=0):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (rid, run, T0, resource, f"/{resource}", skip, 2, attempt, status, None if status else "timeout",
            T0 + dt.timedelta(minutes=minute), text)


def test_cart_gates_find_each_dirty_row(spark):
    rows = [
        fx.cart(1, None, [(5, None, 1.0, 1, None, None, None)], 0),
        fx.cart(2, 7, [], 1),
        fx.cart(3, 7, None, 2),
        fx.cart(4, 7, [None, (5, None, 1.0, None, None, None, None)], 3),
        fx.cart(5, 7, [(None, None, 1.0, 2, None, None, None)], 4),
    ]
    carts = spark.createDataFrame(rows, fx.CARTS_SCHEMA)
    casts = {(r["id"], r["field"]) for r in Q.cart_cast_violations(carts).collect()}
    assert casts == {(1, "userId"), (4, "products.quantity"), (5, "products.id")}
    baskets = {(r["id"], r["reason"]) for r in Q.cart_empty_baskets(carts).collect()}
    assert baskets == {(2, "empty"), (3, "null"), (4, "null_element")}


def test_document_cast_violations(spark):
    bad = [
        fx.doc(1, "N/A", fx.IRENE, [(1, "x", "k", 1.0, 1, 0.0)], 1.0, 0),
        fx.doc(2, "2025-01-01T00:00:00+05:30", (11, "L", "l@x", None, "2025-13-01"), [(1, "x", "k", 1.0, None, 0.0)], 1.0, 1),
        fx.doc(3, "2025-01-01T00:00:00Z", (None, "L", "l@x", None, None), [(1, "x", "k", None, 1, None)], None, 2),
    ]
    docs = spark.createDataFrame(bad, fx.DOCS_SCHEMA)
    got = {(r["id"], r["field"], r["value"]) for r in Q.doc_cast_violations(docs).collect()}
    assert got == {
        (1, "order_timestamp", "N/A"),
        (2, "customer.signup_date", "2025-13-01"),
        (2, "products.quantity", None),
        (3, "customer.id", None),
        (3, "customer.signup_date", None),
    }


def test_join_conflicts_orphans_and_duplicates(spark):
    carts = spark.createDataFrame([
        fx.cart(1, 71, [(31, None, None, 1, None, None, None)], 0),
        fx.cart(1, 72, [(999, None, None, 1, None, None, None)], 1),
        fx.cart(2, 77, [(32, None, None, 1, None, None, None)], 2),
        fx.cart(2, 77, [(32, None, None, 1, None, None, None)], 3),
    ], fx.CARTS_SCHEMA)
    users = spark.createDataFrame(fx.USERS + [fx.user(71, "A", "B", None, None, 2)], fx.USERS_SCHEMA)
    products = spark.createDataFrame(
        fx.CATALOGUE + [fx.product(32, "Kettle", None, 25.0, None, 2)], fx.PRODUCTS_SCHEMA)
    conflicts = {(r["table_name"], r["id"], r["rows"], r["owners"]) for r in Q.join_key_conflicts(users, products, carts).collect()}
    assert conflicts == {("users", 71, 2, None), ("products", 32, 2, None), ("carts", 1, 2, 2)}
    assert {r["customer_id"] for r in Q.orphan_customers(carts, users).collect()} == {77}
    # Product 32 has one row with a category in this catalogue; 999 is missing.
    assert {(r["product_id"], r["reason"]) for r in Q.orphan_products(carts, products).collect()} == {(999, "missing")}
    only_null = spark.createDataFrame([fx.product(32, "H", None, 25.0, None, 0)], fx.PRODUCTS_SCHEMA)
    assert {(r["product_id"], r["reason"]) for r in Q.orphan_products(carts, only_null).collect()} == {
        (999, "missing"), (32, "null_category"), (31, "missing")}
    docs = spark.createDataFrame([fx.doc(9, "x", fx.IRENE, [], 1.0, 0), fx.doc(9, "x", fx.IRENE, [], 1.0, 1)], fx.DOCS_SCHEMA)
    dups = {(r["table_name"], r["id"], r["occurrences"]) for r in Q.duplicate_record_ids(products, users, carts, docs).collect()}
    assert dups == {("products", 32, 2), ("users", 71, 2), ("carts", 1, 2), ("carts", 2, 2), ("order_docs", 9, 2)}


def test_enforce_raises_with_a_sample(spark):
    carts = spark.createDataFrame([fx.cart(1, None, [], 0)], fx.CARTS_SCHEMA)
    with pytest.raises(GateError) as err:
        enforce(Q.cart_cast_violations(carts), "cast_violations")
    assert err.value.gate == "cast_violations" and len(err.value.sample) == 1
    with pytest.raises(GateError):
        enforce_all({"empty": Q.cart_empty_baskets(carts), "cast": Q.cart_cast_violations(carts)})


def _log(spark):
    carts_p0 = {"carts": [{"id": 1, "userId": 3, "products": []}, {"id": 2, "products": [], "userId": None}],
                "total": 3, "skip": 0, "limit": 2}
    carts_p1 = {"carts": [{"id": 3, "userId": 4, "products": [], "note": "Ünïcode ✓"}], "total": "3", "skip": 2, "limit": 2}
    users_p0 = {"users": [{"id": 5, "firstName": "A", "lastName": "B", "email": None}], "total": 1}
    rows = [
        page(1, 1, "carts", 0, carts_p0),
        page(2, 1, "carts", 2, None, status=None, attempt=1, minute=1),
        page(3, 1, "carts", 2, None, status=503, attempt=2, minute=2),
        page(4, 1, "carts", 2, carts_p1, attempt=3, minute=3),
        page(4, 1, "carts", 2, carts_p1, attempt=3, minute=3),
        page(5, 1, "users", 0, users_p0, minute=4),
        page(6, 1, "products", 0, '{"products": [{"id": 1, "title"', minute=5),
    ]
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def test_paged_scan_counts_logged_copies_once(spark):
    got = paged_scan(_log(spark)).collect()
    keys = sorted((r["resource"], r["skip"], r["record_index"], r["id"], r["total"]) for r in got)
    assert keys == [("carts", 0, 0, 1, 3), ("carts", 0, 1, 2, 3), ("carts", 2, 0, 3, 3), ("users", 0, 0, 5, 1)]
    third = [r for r in got if r["id"] == 3][0]
    assert json.loads(third["record"]) == {"id": 3, "userId": 4, "products": [], "note": "Ünïcode ✓"}


def test_missing_keys_tell_absent_from_null(spark):
    recs = paged_scan(_log(spark))
    missing = {(r["resource"], r["id"]): list(r["missing_keys"]) for r in missing_required_keys(recs).collect()}
    assert missing == {}
    broken = spark.createDataFrame(
        [page(9, 2, "users", 0, {"users": [{"id": 8, "firstName": "A", "email": None}], "total": 1})], PAGES_SCHEMA)
    missing = {r["id"]: list(r["missing_keys"]) for r in missing_required_keys(paged_scan(broken)).collect()}
    assert missing == {8: ["lastName"]}
    cov = {(r["field"]): (r["present"], r["null_valued"], r["missing"]) for r in required_key_coverage(paged_scan(broken)).collect()}
    assert cov == {"id": (1, 0, 0), "firstName": (1, 0, 0), "lastName": (0, 0, 1), "email": (1, 1, 0)}


def test_fetch_attempts_summary(spark):
    got = {r["resource"]: r for r in fetch_attempts(_log(spark)).collect()}
    carts = got["carts"]
    assert (carts["pages"], carts["attempts"], carts["failed_attempts"], carts["retried_pages"]) == (2, 4, 2, 1)
    assert (carts["backoff_seconds"], carts["invalid_bodies"], carts["records"], carts["logged_twice"]) == (3, 0, 3, 1)
    assert (got["products"]["invalid_bodies"], got["products"]["records"]) == (1, 0)


def test_ingest_stops_at_the_first_failing_resource(spark):
    records, failures = ingest_raw(_log(spark), 1)
    assert failures["carts"] is None and failures["users"] is None and failures["products"] is not None
    got = sorted((r["resource"], r["record_pos"], r["id"]) for r in records.collect())
    assert got == [("carts", 0, 1), ("carts", 1, 2), ("carts", 2, 3), ("users", 0, 5)]


def test_only_strict_json_bodies_count(spark):
    # Bodies made up for this test: one sound, the others with trailing text, single quotes and NaN.
    bodies = ['{"carts": [{"id": 1}]}', '{"carts": [{"id": 1}]} tail', "{'carts': [{'id': 1}]}", '{"carts": [{"id": NaN}]}']
    pages = spark.createDataFrame([("carts", b) for b in bodies], "resource string, body string")
    valid = pages.select("body", parsed_records(pages).isNotNull().alias("ok")).collect()
    assert {r["body"]: r["ok"] for r in valid} == {b: k == 0 for k, b in enumerate(bodies)}


def test_dates_end_where_the_text_ends(spark):
    row = spark.sql("SELECT '2025-01-02' AS d, '2025-01-02\\n' AS e, '2025-01-02T03:04:05Z\\n' AS t")
    got = row.select(iso_date(F.col("d")), iso_date(F.col("e")), iso_instant(F.col("t"))).first()
    assert got[0] is not None and got[1] is None and got[2] is None
