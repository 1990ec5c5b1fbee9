"""HTTP GET per row of a request table.

Fetching is I/O, not computation, so it runs where the requests are: one
Python worker per partition sends that partition's requests and returns the
status and body of each as a row (Arrow batches in and out), keeping a few
requests in flight per task.  Partitions times per-task concurrency bound the
load put on the service.

A transport failure (no response) gives a NULL status and body instead of
failing the job.  Spark may run a task again after a failure or for a second
action, so persist or write the result before using it twice.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The per-partition fetch and the default transport travel to the Python
# workers by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (url, query parameters) -> (status code or None, body text or None)
Transport = Callable[[str, Mapping[str, str]], tuple[int | None, str | None]]


def urllib_transport(timeout: float = 10.0) -> Transport:
    """A transport using the standard library; non-2xx answers keep their status and body."""

    def send(url: str, params: Mapping[str, str]) -> tuple[int | None, str | None]:
        query = urllib.parse.urlencode({k: v for k, v in params.items() if v is not None})
        full = f"{url}?{query}" if query else url
        try:
            with urllib.request.urlopen(full, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None

    return send


def fetch_json(
    requests: DataFrame,
    url: str,
    params: Mapping[str, str],
    transport: Transport | None = None,
    constants: Mapping[str, str] | None = None,
    partitions: int | None = None,
    concurrency: int = 8,
    retries: int = 2,
    backoff: float = 0.5,
) -> DataFrame:
    """GET ``url`` once per request row; add ``status_code`` and ``body``.

    ``params`` maps query parameter names to request columns; ``constants``
    adds fixed parameters (an API key supplied by the caller, units, ...).
    Each task keeps up to ``concurrency`` requests in flight, so at most
    ``partitions * concurrency`` calls run at once.  A call with no response,
    a 429 or a 5xx answer is tried again up to ``retries`` times, waiting
    ``backoff`` seconds and doubling; the last answer is kept.
    ``transport`` is shipped to the executors with the task; it must be a
    picklable function or object (a module-level function of a package the
    executors can import, or one registered for pickling by value).
    """
    send = transport or urllib_transport()
    fixed = dict(constants or {})
    mapping = dict(params)
    out_schema = T.StructType(
        list(requests.schema.fields)
        + [T.StructField("status_code", T.IntegerType()), T.StructField("body", T.StringType())]
    )

    def call(query: dict) -> tuple[int | None, str | None]:
        wait = backoff
        for attempt in range(retries + 1):
            status, body = send(url, query)
            retry = status is None or status == 429 or status >= 500
            if not retry or attempt == retries:
                return status, body
            time.sleep(wait)
            wait *= 2
        return status, body

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for batch in batches:
                queries = []
                for values in batch.pop("__parameters"):
                    queries.append(dict(zip(mapping, values)) | fixed)
                answers = list(pool.map(call, queries))
                yield batch.assign(
                    status_code=pd.array([a[0] for a in answers], dtype="Int32"),
                    body=pd.array([a[1] for a in answers], dtype="object"),
                )

    # Written as text by Spark: pandas would turn whole numbers next to a NULL into fractions.
    parameters = F.array(*[F.col(f"`{column}`").cast("string") for column in mapping.values()])
    requests = requests.withColumn("__parameters", parameters.cast("array<string>"))
    source = requests.repartition(partitions) if partitions else requests
    return source.mapInPandas(fetch_batches, out_schema)
