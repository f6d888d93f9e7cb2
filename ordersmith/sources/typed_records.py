"""Typed tables out of raw JSON records, with a rule for each field.

API records are loose: numbers come as text, keys are absent, quantities have
fractions. Every field is read as text first and then typed by its rule, so a
value that its rule can't accept is reported with its place, not lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT = "text"
ID = "id"  # a whole number; anything else is unreadable
COUNT = "count"  # a number, cut to its whole part; text that is none is unreadable
PRICE = "price"  # a number; text that is none is unreadable
AMOUNT = "amount"  # a number; text that is none is null
TOTAL = "total"  # a number, cut to its whole part; text that is none is null

_TYPES = {TEXT: "string", ID: "bigint", COUNT: "bigint", PRICE: "double", AMOUNT: "double", TOTAL: "bigint"}
_STRICT = {ID, COUNT, PRICE}
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

CART_LINE = {
    "id": ID, "title": TEXT, "price": AMOUNT, "quantity": COUNT, "total": AMOUNT, "discountPercentage": AMOUNT, "discountedTotal": AMOUNT,
}
#: the fields of each resource; a list holds the fields of an array's elements, a dict those of an object
FIELDS = {
    "carts": {
        "id": ID, "userId": ID, "products": [CART_LINE], "total": AMOUNT, "discountedTotal": AMOUNT, "totalProducts": TOTAL, "totalQuantity": TOTAL,
    },
    "users": {
        "id": ID, "firstName": TEXT, "lastName": TEXT, "email": TEXT, "username": TEXT, "address": {"address": TEXT, "city": TEXT, "postalCode": TEXT},
    },
    "products": {
        "id": ID, "title": TEXT, "category": TEXT, "brand": TEXT, "price": PRICE, "discountPercentage": AMOUNT, "stock": TOTAL, "rating": AMOUNT,
    },
}


def _text_schema(fields: dict) -> str:
    def kind(rule) -> str:
        if isinstance(rule, list):
            return f"array<{_text_schema(rule[0])}>"
        return _text_schema(rule) if isinstance(rule, dict) else "string"

    return "struct<" + ",".join(f"`{name}`:{kind(rule)}" for name, rule in fields.items()) + ">"


def _number(text: Column, rule: str) -> Column:
    number = F.when(text.rlike(_NUMBER), F.trim(text))
    if rule in (PRICE, AMOUNT):
        value = number.try_cast("double")
        return F.when(F.abs(value) < float("inf"), value)
    exact = number.try_cast("decimal(38,9)")
    if rule == ID:
        exact = F.when(exact == F.floor(exact), exact)
    return exact.try_cast("bigint")


def _typed(value: Column, rule) -> Column:
    if isinstance(rule, list):
        return F.transform(value, lambda element: _typed(element, rule[0]))
    if isinstance(rule, dict):
        return F.when(value.isNotNull(), F.struct(*[_typed(value[name], r).alias(name) for name, r in rule.items()]))
    return value if rule == TEXT else _number(value, rule)


def _unreadable(value: Column, rule, path: str) -> list[Column]:
    """Arrays of (field, value) for what strict rules can't accept."""
    if isinstance(rule, list):
        nested = F.transform(value, lambda element: F.concat(*_unreadable_fields(element, rule[0], f"{path}[].")))
        return [F.coalesce(F.flatten(F.filter(nested, lambda found: found.isNotNull())), _none())]
    if isinstance(rule, dict):
        return _unreadable_fields(value, rule, f"{path}.")
    if rule not in _STRICT:
        return []
    bad = value.isNotNull() & _number(value, rule).isNull()
    return [F.when(bad, F.array(F.struct(F.lit(path).alias("field"), value.alias("value")))).otherwise(_none())]


def _none() -> Column:
    return F.array().cast("array<struct<field:string,value:string>>")


def _unreadable_fields(value: Column, fields: dict, path: str) -> list[Column]:
    return [found for name, rule in fields.items() for found in _unreadable(value[name], rule, f"{path}{name}")]


def typed_records(records: DataFrame, resource: str) -> DataFrame:
    """``records`` (record_pos, record, snapshot_ts) of one resource as its table.

    Keys map by name to the table's columns: an absent key is null, unknown keys
    are ignored. ``unreadable`` lists (field, value) for ids, quantities and
    prices that are no such number; these columns are null."""
    fields = FIELDS[resource]
    parsed = records.withColumn("__record", F.from_json("record", _text_schema(fields)))
    value = F.col("__record")
    return parsed.select(
        *[_typed(value[name], rule).alias(name) for name, rule in fields.items()],
        "snapshot_ts",
        "record_pos",
        F.concat(*_unreadable_fields(value, fields, "")).alias("unreadable"),
    )


def unreadable_values(typed: DataFrame) -> DataFrame:
    """One row per value that a strict rule could not accept."""
    return typed.select("record_pos", F.explode("unreadable").alias("u")).select("record_pos", "u.*")
