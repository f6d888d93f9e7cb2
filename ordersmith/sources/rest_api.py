"""A Spark data source that reads a paged REST collection on the executors.

``spark.read.format("shop_api").option("resource", "carts").option("base_url", url).load()``

The driver fetches the first page once to learn ``total`` and splits the
collection into offset ranges of ``pages_per_partition`` pages; each range is
one input partition, fetched by a task. Within a range, ``skip`` advances by
the rows actually received (a short page is followed by the next offset), a
request never asks past the range's end, and an empty page ends the range.
Without a ``total`` one task reads on until a page is empty.

Failed requests (HTTP 429, 500, 502, 503, 504, timeouts and other network
errors) are retried up to ``max_attempts`` attempts in all, waiting
``backoff * 2 ** (attempt - 1)`` seconds after each failure (1, 2 and 4 s by
default). A body that is not valid JSON, or that lacks the array under the
resource's name, fails the task without a retry.

The transport is pluggable: ``http`` (the default) uses the standard library;
``dir:<folder>`` replays recorded pages from ``<folder>/<resource>/<skip>.json``,
optionally failing first as listed in ``<skip>.fail`` (e.g. ``503,timeout``).
"""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ordersmith.sources.api_pages import REQUIRED_KEYS, RETRY_STATUSES

SCHEMA = "resource string, skip bigint, record_index int, id bigint, record string, total bigint"

DEFAULTS = {"page_size": "100", "timeout": "30", "max_attempts": "4", "backoff": "1.0", "pages_per_partition": "10"}


class RetryableError(Exception):
    """A failed attempt worth repeating (rate limit, server error, network)."""


class BodyError(Exception):
    """A response whose body cannot be used; not retried."""


class HttpTransport:
    def __init__(self, base_url: str, timeout: float):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout

    def get(self, resource: str, skip: int, limit: int) -> str:
        query = urllib.parse.urlencode({"limit": limit, "skip": skip})
        try:
            with urllib.request.urlopen(f"{self.base_url}/{resource}?{query}", timeout=self.timeout) as response:
                return response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            if err.code in RETRY_STATUSES:
                raise RetryableError(f"status {err.code}") from err
            raise
        except (urllib.error.URLError, TimeoutError, ConnectionError) as err:
            raise RetryableError(str(err)) from err


class DirTransport:
    """Recorded pages; ``<skip>.fail`` lists what the first attempts return."""

    def __init__(self, folder: str):
        self.folder = folder
        self.attempts: dict[tuple[str, int], int] = {}

    def get(self, resource: str, skip: int, limit: int) -> str:
        key = (resource, skip)
        self.attempts[key] = self.attempts.get(key, 0) + 1
        fail_path = os.path.join(self.folder, resource, f"{skip}.fail")
        if os.path.exists(fail_path):
            with open(fail_path, encoding="utf-8") as f:
                failures = [x.strip() for x in f.read().split(",") if x.strip()]
            if self.attempts[key] <= len(failures):
                raise RetryableError(failures[self.attempts[key] - 1])
        path = os.path.join(self.folder, resource, f"{skip}.json")
        if os.path.exists(path):
            with open(path, encoding="utf-8") as f:
                body = json.load(f)
            records = body.get(resource)
            if isinstance(records, list):
                body[resource] = records[:limit]
            return json.dumps(body)
        return json.dumps(self._by_offset(resource, skip, limit))

    def _by_offset(self, resource: str, skip: int, limit: int) -> dict:
        """Records at offsets skip..skip+limit-1 of the recorded pages."""
        folder = os.path.join(self.folder, resource)
        records: dict[int, object] = {}
        total = None
        for name in os.listdir(folder) if os.path.isdir(folder) else []:
            if not name.endswith(".json"):
                continue
            start = int(name[: -len(".json")])
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                body = json.load(f)
            total = body.get("total", total)
            for i, record in enumerate(body.get(resource) or []):
                records.setdefault(start + i, record)
        page = [records[i] for i in range(skip, skip + limit) if i in records]
        return {resource: page, "total": total, "skip": skip, "limit": limit}


def make_transport(options: dict):
    kind = options.get("transport", "http")
    if kind.startswith("dir:"):
        return DirTransport(kind[len("dir:"):])
    return HttpTransport(options["base_url"], float(options.get("timeout", DEFAULTS["timeout"])))


@dataclass(frozen=True)
class PageRange(InputPartition):
    start: int
    end: int | None  # None: up to the first empty page


def fetch_page(transport, resource: str, skip: int, limit: int, max_attempts: int, backoff: float) -> dict:
    """One page, retried on retryable failures; returns the parsed body."""
    for attempt in range(1, max_attempts + 1):
        try:
            text = transport.get(resource, skip, limit)
            break
        except RetryableError:
            if attempt == max_attempts:
                raise
            time.sleep(backoff * 2 ** (attempt - 1))
    try:
        body = json.loads(text)
    except json.JSONDecodeError as err:
        raise BodyError(f"{resource} skip={skip}: body is not valid JSON") from err
    if not isinstance(body, dict) or not isinstance(body.get(resource), list):
        raise BodyError(f"{resource} skip={skip}: body lacks the {resource!r} array")
    return body


def _whole(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, float) and value.is_integer():
        return int(value)
    if isinstance(value, str) and value.strip().lstrip("-").isdigit():
        return int(value)
    return None


class ShopApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = {**DEFAULTS, **options}
        self.resource = self.options["resource"]
        if self.resource not in REQUIRED_KEYS:
            raise ValueError(f"unknown resource {self.resource!r}; expected one of {', '.join(REQUIRED_KEYS)}")
        self.page_size = int(self.options["page_size"])

    def _fetch(self, transport, skip: int, limit: int) -> dict:
        return fetch_page(
            transport, self.resource, skip, limit, int(self.options["max_attempts"]), float(self.options["backoff"])
        )

    def partitions(self):
        first = self._fetch(make_transport(self.options), 0, self.page_size)
        total = _whole(first.get("total"))
        if total is None:
            return [PageRange(0, None)]
        span = self.page_size * int(self.options["pages_per_partition"])
        return [PageRange(start, min(start + span, total)) for start in range(0, max(total, 1), span)]

    def read(self, partition: PageRange):
        transport = make_transport(self.options)
        skip = partition.start
        while partition.end is None or skip < partition.end:
            limit = self.page_size if partition.end is None else min(self.page_size, partition.end - skip)
            body = self._fetch(transport, skip, limit)
            records = body[self.resource][:limit]
            if not records:
                break
            total = _whole(body.get("total"))
            for index, record in enumerate(records):
                rid = _whole(record.get("id")) if isinstance(record, dict) else None
                yield (self.resource, skip, index, rid, json.dumps(record, ensure_ascii=False), total)
            skip += len(records)


class ShopApiDataSource(DataSource):
    """Records of one paged collection: resource, skip, record_index, id, record (JSON), total."""

    @classmethod
    def name(cls) -> str:
        return "shop_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ShopApiReader(dict(self.options))


def register(spark) -> None:
    """Make ``spark.read.format("shop_api")`` available in this session."""
    spark.dataSource.register(ShopApiDataSource)
