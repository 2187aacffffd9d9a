"""Fetching JSON over HTTP from Spark executors.

Requests are rows of a DataFrame; ``fetch_responses`` repartitions them to cap the
number of concurrent connections and calls the transport inside ``mapInPandas``,
one transport session per partition. Every failure (timeout, HTTP error status,
connection error) is caught per request and landed as a row with its status and
error text, so one bad request never fails the job. The result should be written
once and read back: Spark may re-run a task, and every action on an unwritten
result would fetch again.
"""

from __future__ import annotations

import http.client
import threading
import urllib.parse
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar import weather as W

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

REQUEST_PARAMS = ["latitude", "longitude", "hourly", "start_date", "end_date", "timezone", "wind_speed_unit"]


class HttpTransport:
    """Where requests go. Executors call ``open`` once per partition for a session."""

    def __init__(self, base_url: str = W.API_BASE_URL, timeout_s: float = W.REQUEST_TIMEOUT_S):
        self.base_url = base_url
        self.timeout_s = timeout_s

    def open(self) -> HttpSession:
        return HttpSession(self.base_url, self.timeout_s)


class HttpSession:
    """GET for JSON with a timeout, no API key; each thread keeps its connection open."""

    def __init__(self, base_url: str, timeout_s: float):
        self.url = urllib.parse.urlsplit(base_url)
        self.timeout_s = timeout_s
        self.connections: dict[int, http.client.HTTPConnection] = {}

    def _connection(self) -> http.client.HTTPConnection:
        kind = http.client.HTTPSConnection if self.url.scheme == "https" else http.client.HTTPConnection
        return self.connections.setdefault(threading.get_ident(), kind(self.url.netloc, timeout=self.timeout_s))

    def get(self, params: dict) -> tuple[int | None, str | None, str | None]:
        """``(status, body, error)``; the status is None when no response arrived."""
        connection = self._connection()
        reused = connection.sock is not None
        try:
            connection.request("GET", f"{self.url.path}?{urllib.parse.urlencode(params)}", headers={"Accept": "application/json"})
            response = connection.getresponse()
            body = response.read().decode("utf-8", errors="replace")
        except (http.client.HTTPException, OSError) as exc:
            connection.close()  # the next request connects anew
            if reused and isinstance(exc, ConnectionError):  # the server had closed the idle connection
                return self.get(params)
            return None, None, f"{type(exc).__name__}: {exc}"
        error = None if response.status == 200 else f"HTTP error: {response.status} {response.reason}"
        return response.status, body, error

    def close(self) -> None:
        for connection in self.connections.values():
            connection.close()


def _fetch_partition(transport, in_flight: int):
    def one(session, rec: dict) -> dict:
        params = {k: rec[k] for k in REQUEST_PARAMS}
        sent = pd.Timestamp.now(tz="UTC")
        try:
            status, body, error = session.get(params)
        except Exception as exc:  # a transport bug must not fail the other requests
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        return {
            "city": rec["city"],
            "lat": rec["latitude"],
            "lon": rec["longitude"],
            "start_date": rec["start_date"],
            "end_date": rec["end_date"],
            "timezone": rec["timezone"],
            "requested_at": sent,
            "http_status": status,
            "error": error,
            "body": body,
        }

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from concurrent.futures import ThreadPoolExecutor

        session = transport.open()
        try:
            with ThreadPoolExecutor(max_workers=max(1, in_flight)) as pool:
                for pdf in batches:
                    out = list(pool.map(lambda rec: one(session, rec), pdf.to_dict("records")))
                    frame = pd.DataFrame(out, columns=[f.name for f in RESPONSE_SCHEMA.fields])
                    frame["http_status"] = frame["http_status"].astype("Int32")
                    yield frame
        finally:
            session.close()

    return run


def fetch_responses(requests: DataFrame, transport=None, parallelism: int = 8, in_flight: int = 4) -> DataFrame:
    """One response row per request row, fetched on executors, failures isolated.

    At most ``parallelism * in_flight`` requests are open at once: ``parallelism`` tasks,
    each overlapping ``in_flight`` blocking calls on its own transport session.
    """
    transport = transport or HttpTransport()
    reqs = requests.repartition(parallelism)
    return reqs.mapInPandas(_fetch_partition(transport, in_flight), RESPONSE_SCHEMA)


def fetch_and_land(spark, requests: DataFrame, path: str, transport=None, parallelism: int = 8, in_flight: int = 4) -> DataFrame:
    """Fetch every request once, land the responses as Parquet at ``path`` and return
    them read back (with a stable ``resp_id``), so later steps never fetch again."""
    fetched = fetch_responses(requests, transport, parallelism, in_flight)
    rid = F.xxhash64("city", "start_date", "end_date", "requested_at")
    fetched.select(rid.alias("resp_id"), *RESPONSE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(path)
    schema = T.StructType([T.StructField("resp_id", T.LongType())] + RESPONSE_SCHEMA.fields)
    return spark.read.schema(schema).parquet(path)
