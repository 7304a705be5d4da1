"""Transports that fetch feed pages over HTTP or replay saved responses."""

import gzip
import math
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import islice
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from jobstrata import __version__
from jobstrata.feeds.formats import board_token
from jobstrata.operators.joins import salted_join
from jobstrata.operators.ranking import first_per_key
from jobstrata.sources.scratch import materialize

CONNECTIONS_PER_TASK = 8


class Transport(Protocol):
    """Interface for fetching the responses to a DataFrame of requests."""

    def send(self, requests: DataFrame, timeout: float) -> DataFrame:
        """Return one row per request, with `payload` and `error` added and `fetch_id` populated.

        Each request has `pos`, `source`, `token`, `page`, `url` and the `fetch_id` of the previous page,
        if any. A request with no response gets a null `fetch_id`. Requests are not retried, and
        re-evaluating the result must not send them again.
        """


@dataclass(frozen=True)
class HttpTransport:
    """Send GET requests from the executors, at most `connections` at a time, following redirects and accepting gzip."""

    connections: int = 64
    open_url: Callable = urllib.request.urlopen

    def send(self, requests: DataFrame, timeout: float) -> DataFrame:
        open_url = self.open_url
        num_tasks = math.ceil(self.connections / CONNECTIONS_PER_TASK)
        threads_per_task = self.connections // num_tasks
        headers = {
            "Accept": "application/json",
            "Accept-Encoding": "gzip",
            "User-Agent": f"jobstrata/{__version__}",
        }
        schema = (
            StructType(list(requests.schema))
            .add("payload", StringType())
            .add("error", StringType())
        )
        arrow_schema = to_arrow_schema(schema.toNullable())

        def fetch_page(request: dict) -> dict:
            try:
                # Pagination URLs come from the feed itself and must not be able to read local files.
                if not request["url"].lower().startswith(("https://", "http://")):
                    raise ValueError("not an HTTP address")
                with open_url(
                    urllib.request.Request(request["url"], headers=headers),
                    timeout=timeout,
                ) as response:
                    body = response.read()
                # Detect gzip by its magic bytes, which valid UTF-8 never starts with.
                body = gzip.decompress(body) if body.startswith(b"\x1f\x8b") else body
                return {"fetch_id": request["pos"], "payload": body.decode("utf-8-sig")}
            except urllib.error.HTTPError as http_error:
                return {"fetch_id": request["pos"], "error": f"HTTP {http_error.code}"}
            except Exception as exc:
                return {"fetch_id": None, "error": f"{type(exc).__name__}: {exc}"}

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pending = (request for batch in batches for request in batch.to_pylist())
            with ThreadPoolExecutor(threads_per_task) as pool:
                while chunk := list(islice(pending, 4 * threads_per_task)):
                    for request, result in zip(chunk, pool.map(fetch_page, chunk)):
                        yield pa.RecordBatch.from_pylist(
                            [request | result], arrow_schema
                        )

        return materialize(
            requests.repartition(num_tasks).mapInArrow(
                fetch_partition, schema.toNullable()
            )
        )


@dataclass(frozen=True)
class SavedResponses:
    """Replay each board's latest fetch from a table of saved pages, with no fallback to older fetches."""

    pages: DataFrame

    def send(self, requests: DataFrame, timeout: float) -> DataFrame:
        # The first page is matched by board alone; later pages must come from the same fetch.
        derived_keys = {
            "_board": board_token("token"),
            "_fetch": F.when(F.col("page") > 1, F.col("fetch_id")).otherwise(0),
        }
        join_keys = ["source", "page", *derived_keys]
        latest_pages = first_per_key(
            self.pages.withColumns(derived_keys),
            join_keys,
            [F.desc("fetched_at"), F.desc("fetch_id")],
        )
        responses = latest_pages.select(*join_keys, "fetch_id", "payload", "error")
        keyed_requests = requests.withColumns(derived_keys).drop("fetch_id")
        return salted_join(
            keyed_requests, responses, join_keys, spread_by=["pos"], how="left"
        ).drop(*derived_keys)
