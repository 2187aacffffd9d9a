"""Parallel fetch: one landed row per request, failures isolated per request."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from isobar.plans.locations import plan_requests
from isobar.sources.http import fetch_and_land


class MadeUpTransport:
    """Answers made up for the test: a timeout, a server error, a crash and successes."""

    def open(self):
        return self

    def close(self):
        pass

    def get(self, params):
        city = params["latitude"]
        if city < 0:
            raise RuntimeError("transport bug")
        if city < 10:
            return None, None, "TimeoutError: timed out"
        if city < 20:
            return 500, json.dumps({"error": True, "reason": "boom"}), "HTTP error: 500"
        return 200, json.dumps({"hourly": {"time": ["2024-03-31T00:00"], "temperature_2m": [1.5]}}), None


def test_each_request_lands_once_with_its_own_outcome(spark, tmp_folder):
    locs = spark.createDataFrame(
        [(f"p{i}", float(lat), 0.0) for i, lat in enumerate([-5, 5, 15, 25, 35, 45, 55, 65])],
        "city string, lat double, lon double",
    )
    reqs = plan_requests(locs, "2024-03-31 12:00:00")
    got = {r.city: (r.http_status, r.error is not None, r.body is not None) for r in
           fetch_and_land(spark, reqs, f"{tmp_folder}/landed", MadeUpTransport(), parallelism=3, in_flight=2).collect()}
    assert got["p0"] == (None, True, False)
    assert got["p1"] == (None, True, False)
    assert got["p2"] == (500, True, True)
    assert all(got[f"p{i}"] == (200, False, True) for i in range(3, 8))
    landed = spark.read.parquet(f"{tmp_folder}/landed")
    assert landed.count() == 8 and landed.select(F.countDistinct("resp_id")).first()[0] == 8


def test_a_session_keeps_its_connection_and_replaces_a_closed_one(monkeypatch):
    import http.client
    from types import SimpleNamespace

    from isobar.sources.http import HttpTransport

    log = []

    class MadeUpConnection:
        """Stands in for a connection that the server closes after two answers."""

        def __init__(self, host, timeout):
            self.sock, self.answers = None, 0

        def request(self, method, target, headers):
            if self.sock is None:
                log.append("connect")
                self.sock, self.answers = object(), 0
            if self.answers == 2:
                raise http.client.RemoteDisconnected("closed")
            self.answers += 1
            log.append(target)

        def getresponse(self):
            return SimpleNamespace(status=200, reason="OK", read=lambda: b"{}")

        def close(self):
            self.sock = None

    monkeypatch.setattr(http.client, "HTTPSConnection", MadeUpConnection)
    session = HttpTransport("https://api.example/v1").open()
    assert [session.get({"n": i}) for i in range(3)] == [(200, "{}", None)] * 3
    assert log == ["connect", "/v1?n=0", "/v1?n=1", "connect", "/v1?n=2"]
