"""Audit events of requests to the service, and their search.

A request record becomes an audit row on arrival (Information, Pending) and
another on completion (Error and Failed when it failed, else Information
and Success).  The client address keeps what follows the last ``:`` (an
IPv4 address inside an IPv6 form), and the text is cut to 1,000 characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Longest audit text kept.
TEXT_LIMIT = 1000


def build_audit_events(requests: DataFrame) -> DataFrame:
    """Audit rows of request records.

    ``requests`` has ``request_id``, ``ts``, ``method``, ``url``, ``client_ip``,
    ``user``, ``body``, ``query``, ``params`` (JSON text), ``finished_at`` and
    ``error`` (null unless it failed).  Each record gives a Pending row at
    ``ts`` and, once finished, an outcome row at ``finished_at``.
    """
    ip = F.substring_index("client_ip", ":", -1)
    parts = [F.concat(F.lit(f"{name}="), F.coalesce(name, F.lit("{}"))) for name in ("params", "query", "body")]
    detail = F.concat_ws(" ", *parts)
    failed = F.col("error").isNotNull()
    arrival = F.struct(
        F.col("ts").alias("ts"), F.lit("Information").alias("type"), F.lit("Pending").alias("status"),
        detail.alias("text"),
    )
    outcome = F.struct(
        F.col("finished_at").alias("ts"),
        F.when(failed, F.lit("Error")).otherwise(F.lit("Information")).alias("type"),
        F.when(failed, F.lit("Failed")).otherwise(F.lit("Success")).alias("status"),
        F.when(failed, F.col("error")).otherwise(detail).alias("text"),
    )
    events = F.when(F.col("finished_at").isNull(), F.array(arrival)).otherwise(F.array(arrival, outcome))
    return requests.select(
        "request_id", F.col("method"), F.col("url"), ip.alias("ip"), F.col("user").alias("created_by"),
        F.inline(events),
    ).select(
        "request_id", "ts", "type", F.lit("Http").alias("category"), "method", "url", "status", "ip",
        F.substring("text", 1, TEXT_LIMIT).alias("text"), "created_by",
    )


def audit_search(events: DataFrame, filters: dict | None = None, start=None, end=None) -> DataFrame:
    """Events matching the given equalities and ``start <= ts < end``, newest first (ties by request)."""
    cond = F.lit(True)
    for col, value in (filters or {}).items():
        if value is None or (isinstance(value, str) and not value.strip()):
            continue
        cond = cond & (F.col(col) == F.lit(value))
    if start is not None:
        cond = cond & (F.col("ts") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("ts") < F.lit(end))
    return events.where(cond).orderBy(F.col("ts").desc(), "request_id", "status")
