"""A small made-up shop in the shape of the raw and interim tables.

Its orders hold what real ones do: a product listed twice, a time with an
offset, values that only the catalogue has. The tests state the expected
results, worked out by hand from the rules of each job.
"""

from __future__ import annotations

import datetime as dt

CART_LINE = "struct<id:bigint,title:string,price:double,quantity:bigint,total:double,discountPercentage:double,discountedTotal:double>"
CARTS_SCHEMA = f"id bigint, userId bigint, products array<{CART_LINE}>, snapshot_ts timestamp, record_pos bigint"
USERS_SCHEMA = (
    "id bigint, firstName string, lastName string, email string, username string, "
    "address struct<address:string,city:string,postalCode:string>, snapshot_ts timestamp, record_pos bigint"
)
PRODUCTS_SCHEMA = (
    "id bigint, title string, category string, price double, discountPercentage double, "
    "snapshot_ts timestamp, record_pos bigint"
)
DOC_LINE = "struct<id:bigint,title:string,category:string,price:double,quantity:bigint,discount:double>"
DOCS_SCHEMA = (
    "order_id bigint, order_timestamp string, "
    "customer struct<id:bigint,name:string,email:string,city:string,signup_date:string>, "
    f"products array<{DOC_LINE}>, "
    "payment_details struct<payment_method:string,payment_status:string,transaction_id:string>, "
    "shipping_cost double, total_items bigint, gross_amount double, total_discount_amount double, "
    "net_amount double, dataset string, generated_at timestamp, record_pos bigint"
)

SNAP = dt.datetime(2026, 3, 30, 5, 15)
GENERATED = dt.datetime(2026, 3, 31, 23, 0)


def doc(order_id, ts, customer, lines, shipping, pos, dataset="synthetic", generated=GENERATED):
    """An order document; ``customer`` is (id, name, email, city, signup), a line
    (product, title, category, price, quantity, discount %)."""
    return (
        order_id, ts, customer, lines, ("paypal", "paid", "TXN-00000000"), shipping, None, None, None, None, dataset, generated, pos,
    )


def cart(cid, user, lines, pos, snap=SNAP):
    """A cart row; lines are (product, title, price, quantity, total, discount %, discounted total)."""
    return (cid, user, lines, snap, pos)


def user(uid, first, last, email, city, pos, snap=SNAP):
    return (uid, first, last, email, f"login-{uid}", (None, city, None), snap, pos)


def product(pid, title, category, price, discount, pos, snap=SNAP):
    return (pid, title, category, price, discount, snap, pos)


IRENE = (71, "Irene Vask", "irene@mail.test", "Ghent", "2025-11-04")
BOYD = (72, "Boyd van Dorn", "boyd@shop.test", None, "2024-12-25")
SUMI = (73, "Sumi Arai", "sumi@mail.test", "Turku", "2026-01-31")

ORDERS = [
    doc(501, "2026-01-15T21:05:00Z", IRENE, [
        (31, "Garden hose", "outdoor", 24.50, 3, 20.0),
        (32, "Work gloves", "clothing", 8.25, 4, 0.0),
        (31, "Garden hose", "outdoor", 24.50, 1, 0.0),
    ], 4.40, 0),
    doc(502, "2026-02-01T00:30:00+02:00", BOYD, [(33, "Desk fan", "home", 39.99, 1, 12.5)], 0.0, 1),
    doc(503, "2026-03-08T06:00:00Z", IRENE, [
        (34, "Tea set", "home", 60.00, 1, 50.0),
        (35, "Rain coat", "clothing", 30.00, 1, 0.0),
    ], 5.10, 2),
    doc(504, "2026-03-09T12:00:00Z", SUMI, [(32, "Work gloves", "clothing", 8.25, 2, 10.0)], 5.15, 3),
]

CATALOGUE = [
    product(31, "Garden hose", "outdoor", 24.50, 20.0, 0),
    product(32, "Work gloves", "clothing", 8.25, None, 1),
    product(33, "Desk fan", "home", 41.00, 3.0, 2),
    product(34, "Tea set", "home", 60.00, None, 3),
]
USERS = [
    user(71, "Irene", "Vask", "IRENE@mail.test", "Ghent", 0),
    user(72, " Boyd ", "van  Dorn", None, None, 1),
]
CARTS = [
    cart(21, 72, [(33, None, 39.99, 1, None, 12.5, None)], 0),
    cart(22, 71, [
        (31, "Garden hose (green)", None, 3, 73.50, None, 58.80),
        (32, "Work gloves", 8.25, 4, None, None, None),
    ], 1),
    cart(23, 71, [(34, "Tea set", 160.00, 2, 320.00, 5.0, 304.00)], 2),
]
