"""Reading the complaints feed: a paged JSON API read as a Spark data source.

The feed serves records newest first through ``$limit``, ``$offset`` and
``$order`` parameters. Pages are planned up front and spread over
``concurrency`` input partitions, so executors fetch them while the number of
simultaneous requests stays capped. Within a partition pages are fetched in
order with a pause between requests. Without ``max_records`` the whole feed is
read: the planner first searches for its last page, so all partitions agree on
where the feed ends, whichever pages fail.

Timeouts and connection errors are retried (``attempts`` tries, ``delay``
seconds apart); HTTP errors and malformed JSON are not. With
``on_error="fail"`` (default) such a page fails the job; with ``"skip"`` it
yields one marker row (``position = -1``, no payload) and the run goes on.
Every row says how many requests its page took.

The transport is pluggable: subclass :class:`ComplaintFeedSource` and
override :meth:`ComplaintFeedSource.transport`.
"""

from __future__ import annotations

import itertools
import json
import math
import socket
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FEED_SCHEMA = "page_offset bigint, position int, payload string, attempts int"
DEFAULT_ORDER = "created_date DESC"


class FeedTimeout(Exception):
    """The request timed out (retried)."""


class FeedConnectionError(Exception):
    """The connection failed (retried)."""


class FeedHTTPError(Exception):
    """The feed answered with an HTTP error (not retried)."""


class FeedJSONError(Exception):
    """The page was not a JSON array (not retried)."""


class HttpTransport:
    """GET ``url?params`` with a timeout, mapping failures onto the feed's error classes."""

    def __init__(self, url: str, timeout: float = 30.0):
        self.url = url
        self.timeout = timeout

    def get(self, params: dict[str, str]) -> bytes:
        target = f"{self.url}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(target, timeout=self.timeout) as response:
                return response.read()
        except urllib.error.HTTPError as exc:
            raise FeedHTTPError(f"HTTP {exc.code} for {target}") from exc
        except (socket.timeout, TimeoutError) as exc:
            raise FeedTimeout(target) from exc
        except urllib.error.URLError as exc:
            if isinstance(exc.reason, (socket.timeout, TimeoutError)):
                raise FeedTimeout(target) from exc
            raise FeedConnectionError(str(exc.reason)) from exc


FEED_ERRORS = (FeedTimeout, FeedConnectionError, FeedHTTPError, FeedJSONError)


@dataclass(frozen=True)
class Answer:
    """What became of a page: its records or the error it ended with, and the number of requests."""

    records: list | None
    attempts: int
    error: Exception | None = None


def request_page(transport, offset: int, limit: int, order: str = DEFAULT_ORDER, attempts: int = 3,
                 delay: float = 5.0, sleep: Callable[[float], None] = time.sleep) -> Answer:
    """Ask for one page; retries only timeouts and connection errors."""
    params = {"$limit": str(limit), "$offset": str(offset), "$order": order}
    for attempt in range(1, attempts + 1):
        try:
            page = json.loads(transport.get(params))
        except (FeedTimeout, FeedConnectionError) as exc:
            error = exc
            if attempt < attempts:
                sleep(delay)
            continue
        except FeedHTTPError as exc:
            return Answer(None, attempt, exc)
        except ValueError as exc:
            return Answer(None, attempt, FeedJSONError(f"offset {offset}: {exc}"))
        if not isinstance(page, list):
            return Answer(None, attempt, FeedJSONError(f"offset {offset}: expected a JSON array"))
        return Answer(page, attempt)
    return Answer(None, attempts, error)


def fetch_page(transport, offset: int, limit: int, order: str = DEFAULT_ORDER, attempts: int = 3,
               delay: float = 5.0, sleep: Callable[[float], None] = time.sleep) -> list:
    """The records of one page, or its error."""
    answer = request_page(transport, offset, limit, order, attempts, delay, sleep)
    if answer.error:
        raise answer.error
    return answer.records


def count_pages(holds_records: Callable[[int], bool | None]) -> int:
    """The number of pages of a feed whose requests may fail.

    ``holds_records`` tells whether a page holds records, or None if the feed
    doesn't answer. Doubling steps find a page beyond the end, halving steps
    the last page; where a page doesn't answer, its neighbours are asked. Pages
    at the end of which nothing can be learned count as holding records.
    """
    last, end, page = -1, None, 0
    while end is None:
        held = holds_records(page)
        if held:
            last = page
        elif held is False:
            end = page
        elif page > 1 << 40:
            raise FeedConnectionError("the feed answers no request")
        page = 2 * page + 1
    while end - last > 1:
        middle = (last + end) // 2
        for page in itertools.chain(range(middle, end), range(middle - 1, last, -1)):
            held = holds_records(page)
            if held is not None:
                break
        else:
            return end
        last, end = (page, end) if held else (last, page)
    return end


@dataclass(frozen=True)
class PagePlan:
    offset: int
    limit: int


def plan_pages(max_records: int, page_size: int) -> list[PagePlan]:
    """``ceil(max_records / page_size)`` pages; the last one asks only for the remainder."""
    pages = math.ceil(max_records / page_size) if max_records > 0 else 0
    return [PagePlan(i * page_size, min(page_size, max_records - i * page_size)) for i in range(pages)]


class FeedPartition(InputPartition):
    def __init__(self, pages: list[PagePlan]):
        super().__init__(pages)
        self.pages = pages


class ComplaintFeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str], transport):
        self.transport = transport
        self.page_size = int(options.get("page_size", 1000))
        limit = options.get("max_records")  # without one, the whole feed is read
        self.max_records = None if limit is None else int(limit)
        self.order = options.get("order", DEFAULT_ORDER)
        self.attempts = int(options.get("attempts", 3))
        self.delay = float(options.get("delay", 5))
        self.pause = float(options.get("pause", 0.5))
        self.concurrency = max(1, int(options.get("concurrency", 4)))
        self.on_error = options.get("on_error", "fail")

    def _request(self, offset: int, limit: int) -> Answer:
        return request_page(self.transport, offset, limit, self.order, self.attempts, self.delay)

    def _holds_records(self, page: int) -> bool | None:
        """Whether the feed has the first record of a page; if that request fails, as the last record of an earlier stretch."""
        first = page * self.page_size
        answer = self._request(first, 1)
        if answer.records is not None:
            return bool(answer.records)
        before = min(first, self.page_size - 1)
        answer = self._request(first - before, before + 1) if before else answer
        return None if answer.records is None else len(answer.records) > before

    def partitions(self) -> list[FeedPartition]:
        if self.max_records is None:
            pages = plan_pages(count_pages(self._holds_records) * self.page_size, self.page_size)
        else:
            pages = plan_pages(self.max_records, self.page_size)
        return [FeedPartition(pages[i::self.concurrency]) for i in range(min(self.concurrency, len(pages)))] or [FeedPartition([])]

    def read(self, partition: FeedPartition) -> Iterator[tuple]:
        encode = json.JSONEncoder(ensure_ascii=False).encode   # json.dumps would make a new encoder for each record
        for i, page in enumerate(partition.pages):
            if i:
                time.sleep(self.pause)
            answer = self._request(page.offset, page.limit)
            if answer.error:
                if self.on_error != "skip":
                    raise answer.error
                yield (page.offset, -1, None, answer.attempts)
                continue
            for position, record in enumerate(answer.records):
                yield (page.offset, position, encode(record), answer.attempts)


class ComplaintFeedSource(DataSource):
    """``spark.read.format("complaint_feed").option("url", ...).load()``."""

    @classmethod
    def name(cls) -> str:
        return "complaint_feed"

    def schema(self) -> str:
        return FEED_SCHEMA

    def transport(self):
        return HttpTransport(self.options["url"], float(self.options.get("timeout", 30)))

    def reader(self, schema) -> ComplaintFeedReader:
        return ComplaintFeedReader(self.options, self.transport())


def read_feed(spark: SparkSession, source: type[ComplaintFeedSource] = ComplaintFeedSource,
              **options) -> DataFrame:
    """Register ``source`` and read the feed with ``options`` (all passed as strings)."""
    spark.dataSource.register(source)
    reader = spark.read.format(source.name())
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
