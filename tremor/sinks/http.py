"""Forwarding raw messages to another cluster's HTTP ingest endpoint."""

from __future__ import annotations

import base64
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import is_valid_key

SENT_SCHEMA = "partition int, offset bigint, status int"


def percent_encode(text: Column) -> Column:
    """UTF-8 percent-encoding with only A-Z a-z 0-9 - . _ ~ left as they are
    (a space becomes %20)."""
    enc = F.url_encode(text)
    return F.replace(F.replace(F.replace(enc, F.lit("+"), F.lit("%20")),
                               F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def forward_requests(messages: DataFrame, endpoint: str) -> DataFrame:
    """(partition, offset, url, body): one POST per valid-key record."""
    base = endpoint[:-1] if endpoint.endswith("/") else endpoint
    return (messages.where(is_valid_key(F.col("key")))
            .select("partition", "offset",
                    F.concat(F.lit(base + "/"), percent_encode(F.col("key"))).alias("url"),
                    F.coalesce(F.col("value"), F.lit("")).alias("body")))


Sender = Callable[[str, str, str, str], int]


def urllib_sender(url: str, body: str, user: str, password: str) -> int:
    """POST ``body`` with basic auth; returns the HTTP status."""
    token = base64.b64encode(f"{user}:{password}".encode()).decode()
    req = urllib.request.Request(url, data=body.encode("utf-8"), method="POST",
                                 headers={"Authorization": f"Basic {token}",
                                          "Content-Type": "application/json"})
    with urllib.request.urlopen(req, timeout=30) as resp:
        return resp.status


def send_all(requests: DataFrame, user: str, password: str,
             sender: Sender = urllib_sender) -> DataFrame:
    """POST every row from the executors, an Arrow batch at a time.

    Any failed request raises, which fails the task and hence the batch;
    delivery is at least once.
    """
    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            status = [sender(u, b, user, password) for u, b in zip(pdf["url"], pdf["body"])]
            bad = [s for s in status if not 200 <= s < 300]
            if bad:
                raise RuntimeError(f"forwarding failed with HTTP status {bad[0]}")
            yield pd.DataFrame({"partition": pdf["partition"], "offset": pdf["offset"],
                                "status": status})

    return requests.mapInPandas(post, SENT_SCHEMA)
