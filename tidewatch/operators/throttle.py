"""Alerts that are held back for a while after each alert of the same service.

Whether a message alerts depends on the alert before it, and so on back to the first. A batch
breaks that chain at fixed spans of time: each span first works out which of its messages
would alert last, for every message that could alert first; following those answers from span
to span gives each span's true start. No task holds more of a service than one span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewatch.functions.codecs import utf8_text
from tidewatch.functions.text import has_substring

QUIET_SECONDS = 300
SPAN_SECONDS = 6 * 3600
# The text between a line's first '[' and the next ']'.
SERVICE = r"^[^\[]*\[([^\]]*)\]"


def service_errors(records: DataFrame, pattern: str = "ERROR") -> DataFrame:
    """Log records whose text contains ``pattern``: kafka_offset, service, kafka_ts, message.

    The service is what stands in the first brackets, null if there are none.
    """
    text = records.select("kafka_offset", "kafka_ts", utf8_text(F.col("value")).alias("message"))
    service = F.when(F.col("message").rlike(SERVICE), F.regexp_extract("message", SERVICE, 1))
    return text.where(has_substring(F.col("message"), pattern)).select("kafka_offset", service.alias("service"), "kafka_ts", "message")


def alerting(times: np.ndarray, after: int | None, quiet: int) -> list[int]:
    """Which of the sorted ``times`` alert: the first one ``quiet`` or more after each alert; ``after`` is the last one before."""
    places, at = [], 0 if after is None else int(np.searchsorted(times, after + quiet))
    while at < len(times):
        places.append(at)
        at = int(np.searchsorted(times, times[at] + quiet))
    return places


def last_alerts(times: np.ndarray, begin: int, quiet: int) -> pd.DataFrame:
    """(until, last): if the first alert of a span may come at ``until`` or earlier, back to the row before, the last comes at ``last``."""
    first = np.arange(min(np.searchsorted(times, begin + quiet) + 1, len(times)))
    last = first.copy()
    while True:
        further = np.searchsorted(times, times[last] + quiet)
        on = further < len(times)
        if not on.any():
            break
        last[on] = further[on]
    keep = np.append(last[1:] != last[:-1], True)
    return pd.DataFrame({"until": times[first[keep]], "last": times[last[keep]]})


def service_alerts(errors: DataFrame, quiet_seconds: int = QUIET_SECONDS, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """The messages of :func:`service_errors` that raise an alert: kafka_offset, service, alerted_at, message, held.

    A service's first message alerts. Those less than ``quiet_seconds`` after its last alert are
    ``held`` back and counted; the next one alerts again. Messages go by time, then by offset.
    """
    quiet, span = quiet_seconds * 1_000_000, max(span_seconds, quiet_seconds) * 1_000_000
    key = F.coalesce(F.concat(F.lit("="), "service"), F.lit("")).alias("key")
    # Messages of one instant alert or are held together, but for the first of them.
    instants = (errors.select(key, F.unix_micros("kafka_ts").alias("us"), "kafka_offset").groupBy("key", "us")
                .agg(F.min("kafka_offset").alias("kafka_offset"), F.count("*").alias("n"))
                .withColumn("span", F.floor(F.col("us") / span)))

    def ends(rows: pd.DataFrame) -> pd.DataFrame:
        found = last_alerts(np.sort(rows["us"].to_numpy()), int(rows["span"].iloc[0]) * span, quiet)
        return found.assign(key=rows["key"].iloc[0], span=rows["span"].iloc[0])

    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        """The last alert before each span of one service."""
        out, last = [], None
        for at, part in rows.sort_values(["span", "until"]).groupby("span"):
            out.append((rows["key"].iloc[0], at, last))
            place = 0 if last is None else int(np.searchsorted(part["until"], last + quiet))
            last = int(part["last"].iloc[place]) if place < len(part) else last
        return pd.DataFrame(out, columns=["key", "span", "before"]).astype({"before": "Int64"})

    def counted(rows: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
        """The span's alerts with the messages up to the next one; those in front belong to the alert before."""
        rows = rows.sort_values("us")
        before = None if pd.isna(starts["before"].iloc[0]) else int(starts["before"].iloc[0])
        times, n, places = rows["us"].to_numpy(), rows["n"].to_numpy(), alerting(rows["us"].to_numpy(), before, quiet)
        total = np.append(0, np.cumsum(n))
        edges = np.array([*places, len(n)])
        out = pd.DataFrame({"us": times[places], "kafka_offset": rows["kafka_offset"].to_numpy()[places], "n": np.diff(total[edges])})
        if edges[0]:
            out = pd.concat([pd.DataFrame({"us": [before], "kafka_offset": None, "n": total[edges[0]]}), out])
        return out.astype({"kafka_offset": "Int64"}).assign(key=rows["key"].iloc[0])

    spans = instants.groupBy("key", "span").applyInPandas(ends, "until long, last long, key string, span long")
    starts = spans.groupBy("key").applyInPandas(follow, "key string, span long, before long")
    found = instants.groupBy("key", "span").cogroup(starts.groupBy("key", "span")).applyInPandas(
        counted, "us long, kafka_offset long, n long, key string")
    alerts = found.groupBy("key", "us").agg(F.max("kafka_offset").alias("kafka_offset"), (F.sum("n") - 1).alias("held"))
    return errors.join(alerts.select("kafka_offset", "held"), "kafka_offset").select(
        "kafka_offset", "service", F.col("kafka_ts").alias("alerted_at"), "message", "held")


def stream_service_alerts(errors: DataFrame, quiet_seconds: int = QUIET_SECONDS) -> DataFrame:
    """The same alerts from a stream, each as soon as its message comes.

    Spark's state store remembers every service's last alert, also over a restart. An alert's row
    counts the messages held in its own micro-batch; later batches add rows without a message for
    those held since. :func:`alert_totals` adds them up. Messages that come after later ones of
    their service are held. A service's errors of one micro-batch meet in one task.
    """
    quiet = quiet_seconds * 1_000_000

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches)).sort_values(["us", "kafka_offset"], ignore_index=True)
        last, offset = state.get if state.exists else (None, None)
        places = alerting(rows["us"].to_numpy(), last, quiet)
        edges = np.array([*places, len(rows)])
        alerts = rows.iloc[places].assign(held=np.diff(edges) - 1)
        if edges[0]:
            alerts = pd.concat([pd.DataFrame({"kafka_offset": [offset], "service": [rows["service"].iloc[0]], "us": [last], "message": [None], "held": [edges[0]]}), alerts])
        if places:
            state.update((int(rows["us"].iloc[places[-1]]), int(rows["kafka_offset"].iloc[places[-1]])))
        yield alerts[["kafka_offset", "service", "us", "message", "held"]]

    key = F.coalesce(F.concat(F.lit("="), "service"), F.lit("")).alias("key")
    found = errors.select(key, "kafka_offset", "service", F.unix_micros("kafka_ts").alias("us"), "message").groupBy("key").applyInPandasWithState(
        step, "kafka_offset long, service string, us long, message string, held long", "us long, kafka_offset long", "append",
        GroupStateTimeout.NoTimeout)
    return found.select("kafka_offset", "service", F.timestamp_micros("us").alias("alerted_at"), "message", "held")


def alert_totals(rows: DataFrame) -> DataFrame:
    """One row per alert from what :func:`stream_service_alerts` wrote so far."""
    return rows.groupBy("kafka_offset", "service", "alerted_at").agg(
        F.max("message").alias("message"), F.sum("held").alias("held"))
