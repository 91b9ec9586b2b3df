"""Dispatch status predicates shared by every audit report.

A logged attempt failed when its status contains 'erro', which covers the
current 'error: <message>' and the legacy 'erro: <message>' statuses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses written by dispatch runs: current ones, then the legacy ones that
# earlier runs wrote ('simulado', 'enviado', 'erro: ...').
SIMULATED = "simulated"
SENT = "sent"
ERROR_PREFIX = "error: "
DRY_RUN_STATUSES = ["simulated", "simulado"]
SENT_STATUSES = ["sent", "enviado"]
FAILURE_MARK = "erro"


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def failed(status="status") -> Column:
    return _col(status).contains(FAILURE_MARK)


def succeeded(status="status") -> Column:
    return ~failed(status)


def status_message(status="status") -> Column:
    """The status text after its first ': ', or the whole status if it has none."""
    s = _col(status)
    pos = F.instr(s, ": ")
    return F.when(pos > 0, F.substr(s, pos + F.lit(2))).otherwise(s)


def error_message(error="error", status="status") -> Column:
    """The logged error, or else the message carried in the status text."""
    return F.coalesce(_col(error), status_message(status))
