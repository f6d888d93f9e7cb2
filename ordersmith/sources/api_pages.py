"""Records out of paged REST API responses.

A collection is fetched in pages (``limit``/``skip``); each status-200 response
body is ``{"<resource>": [records], "total": n, ...}``. Bodies are parsed with
``from_json`` into arrays of JSON text, so each record keeps its exact content
(unknown keys included) and can be checked for keys that are absent rather than
null. A response that was logged twice counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The paged collections and the keys each record must carry (a null value counts as present).
REQUIRED_KEYS = {
    "carts": ("id", "userId", "products"),
    "users": ("id", "firstName", "lastName", "email"),
    "products": ("id", "title", "category", "price"),
}
RESOURCES = tuple(REQUIRED_KEYS)

_BODY_SCHEMA = "struct<" + ",".join(f"{r}:array<string>" for r in RESOURCES) + ",total:string>"

# Failed attempts below this number are followed by a wait of 2^(attempt - 1) seconds.
MAX_ATTEMPTS = 4
RETRY_STATUSES = (429, 500, 502, 503, 504)


def unique_responses(pages: DataFrame) -> DataFrame:
    """One row per response_id (logged copies are equal in every column)."""
    return pages.dropDuplicates(["response_id"])


def parsed_records(pages: DataFrame) -> Column:
    """The array of record texts under the row's resource name, null if the body
    is not valid JSON or holds no array there.

    The body is parsed inside an object with a last field of its own, which is
    lost if text follows the body's closing brace."""
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    wrapped = F.concat(F.lit('{"body":'), F.col("body"), F.lit(',"whole":true}'))
    parsed = F.from_json(wrapped, f"struct<body:{_BODY_SCHEMA},whole:boolean>", options)
    body = F.when(parsed["whole"], parsed["body"])
    pick = None
    for r in RESOURCES:
        pick = (F.when(F.col("resource") == r, body[r]) if pick is None else pick.when(F.col("resource") == r, body[r]))
    # Objects come as their own JSON text, but texts lose their quotes and nulls become SQL nulls.
    plain = F.coalesce(F.forall(pick, lambda r: r.startswith("{")), F.lit(False)) & ~F.col("body").contains('"{')
    variants = F.expr("try_variant_get(try_parse_json(body), concat('$.', resource), 'array<variant>')")
    exact = F.zip_with(
        pick, variants, lambda r, v: F.when(r.isNull(), "null").when(F.schema_of_variant(v) == "STRING", F.to_json(v)).otherwise(r)
    )
    return F.when(pick.isNull() | plain, pick).otherwise(exact)


def reported_total(pages: DataFrame) -> Column:
    raw = F.get_json_object(F.col("body"), "$.total")
    return _whole_number(raw)


def _whole_number(text: Column) -> Column:
    """A long from text holding a whole number (``12`` or ``12.0``), else null."""
    as_dec = text.try_cast("decimal(38,6)")
    return F.when(as_dec == F.floor(as_dec), as_dec.try_cast("long"))


def record_id(record: Column) -> Column:
    """The record's id as an integer; null when absent or not a whole number."""
    return _whole_number(F.get_json_object(record, "$.id"))


def with_records(pages: DataFrame) -> DataFrame:
    """Adds ``records`` (array of JSON text, null when invalid) to status-200 responses."""
    return pages.filter(F.col("status") == 200).withColumn("records", parsed_records(pages))


def paged_scan(pages: DataFrame) -> DataFrame:
    """One row per record of every valid status-200 response, counted once."""
    ok = with_records(unique_responses(pages)).filter(F.col("records").isNotNull())
    return ok.select(
        "run_id",
        "resource",
        "skip",
        reported_total(ok).alias("total"),
        F.posexplode("records").alias("record_index", "record"),
    ).select(
        "run_id",
        "resource",
        "skip",
        F.col("record_index").cast("int").alias("record_index"),
        record_id(F.col("record")).alias("id"),
        "record",
        "total",
    )


def required_keys_column() -> Column:
    """Map literal from resource name to its required keys, in listed order."""
    return F.create_map(
        *[x for r, keys in REQUIRED_KEYS.items() for x in (F.lit(r), F.array(*[F.lit(k) for k in keys]))]
    )


def missing_keys(records: DataFrame) -> Column:
    """Required keys of the row's resource that its record lacks (exact names)."""
    keys = F.json_object_keys(F.col("record"))
    required = required_keys_column()[F.col("resource")]
    return F.filter(required, lambda k: ~F.coalesce(F.array_contains(keys, k), F.lit(False)))
