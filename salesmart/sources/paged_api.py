"""A Spark data source that fetches a paged REST API into landed-page rows.

Queries (endpoint, query key, scope) are dealt into lanes, one input partition each, so several
are fetched at once while the pages of one query are fetched in order: page 1 tells the page
count. All lanes together keep the pace that the API allows: a lane leaves as many pauses between
its requests as there are lanes, and lanes start one pause apart. The rows have the landed-page layout that
``salesmart.sources.pages`` flattens, so a live fetch and a landed extract are loaded by
the same code. In strict mode a page whose status is not ``Y`` fails the read; otherwise it
is landed and the query is reported incomplete by the page audit.

Options: ``url`` (template with ``{endpoint}``, ``{query_key}``, ``{scope}``, ``{page_no}``;
``file://`` URLs serve tests), ``queries`` (JSON list of [endpoint, query_key, scope]),
``token`` (sent as a bearer token), ``pause`` (seconds between any two requests to the API),
``lanes`` (queries fetched at once at most), ``retries``, ``strict`` (``true`` or ``false``).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import time
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = ("page_id bigint, endpoint string, query_key string, scope string, page_no int, "
               "fetched_at timestamp_ntz, body string")


class Lane(InputPartition):
    """Queries fetched one after another by one task, and the time between its requests."""

    def __init__(self, queries: list[list[str]], first_pause: float, pause: float):
        super().__init__(tuple(map(tuple, queries)))
        self.queries, self.first_pause, self.pause = queries, first_pause, pause


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.queries = json.loads(options.get("queries", "[]"))
        self.token = options.get("token")
        self.pause = float(options.get("pause", "0.5"))
        self.lanes = int(options.get("lanes", "4"))
        self.retries = int(options.get("retries", "3"))
        self.strict = options.get("strict", "true").lower() == "true"

    def partitions(self):
        lanes = min(self.lanes, len(self.queries))
        return [Lane(self.queries[i::lanes], i * self.pause, lanes * self.pause) for i in range(lanes)]

    def _get(self, url: str, pause: float) -> str:
        req = urllib.request.Request(url)
        if self.token:
            req.add_header("Authorization", f"Bearer {self.token}")
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(req, timeout=60) as resp:
                    return resp.read().decode("utf-8")
            except OSError:
                if attempt == self.retries:
                    raise
                time.sleep(pause * (attempt + 1))
        raise RuntimeError("unreachable")

    def read(self, partition: Lane):
        pause = partition.first_pause
        for query in partition.queries:
            for row in self._pages(query, pause, partition.pause):
                yield row
            pause = partition.pause

    def _pages(self, query: list[str], first_pause: float, pause: float):
        endpoint, query_key, scope = query
        q = {k: urllib.parse.quote(str(v), safe="") for k, v in zip(("endpoint", "query_key", "scope"), query, strict=True)}
        page_no, count = 1, 1
        while page_no <= count:
            time.sleep(first_pause if page_no == 1 else pause)
            body = self._get(self.url.format(page_no=page_no, **q), pause)
            fetched = dt.datetime.now().replace(tzinfo=None)
            try:
                parsed = json.loads(body)
            except ValueError:
                parsed = None
            ok = isinstance(parsed, dict) and parsed.get("status") == "Y"
            if self.strict and not ok:
                raise ValueError(f"page {page_no} of {endpoint}/{query_key}/{scope} is not a complete page with status Y")
            key = f"{endpoint}|{query_key}|{scope}|{page_no}|{fetched.isoformat()}"
            page_id = int.from_bytes(hashlib.sha1(key.encode()).digest()[:8], "big") >> 1
            yield (page_id, endpoint, query_key, scope, page_no, fetched, body)
            if not ok:
                return
            if page_no == 1:
                count = int(parsed.get("pageCount") or 0)
            page_no += 1


class PagedApiSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema):
        return PagedApiReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(PagedApiSource)
