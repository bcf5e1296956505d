"""Expressions over raw log lines: ``timestamp http_method http_path user_id``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rewardlens.functions.times import is_iso_instant, parse_iso_instant

# The four fields of a log line, in order.
LOG_FIELDS = ("timestamp", "http_method", "http_path", "user_id")

# Reasons a line is quarantined, in the order they are tested.
REASON_EMPTY = "empty"
REASON_TOO_FEW = "too_few_fields"
REASON_TOO_MANY = "too_many_fields"
REASON_EMPTY_FIELD = "empty_field"
REASON_BAD_TIMESTAMP = "bad_timestamp"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Pieces of a line split at every single space; empty pieces kept."""
    return F.split(_col(line), " ", -1)


def token(pieces: Column, i: int) -> Column:
    """Zero-based piece ``i``, NULL when the line has fewer pieces."""
    return F.get(pieces, i)


def parsed_fields(line: Column | str) -> list[Column]:
    """The four typed log columns of a line; never fails on a bad line."""
    pieces = tokens(line)
    return [
        parse_iso_instant(token(pieces, 0)).alias("timestamp"),
        token(pieces, 1).alias("http_method"),
        token(pieces, 2).alias("http_path"),
        token(pieces, 3).alias("user_id"),
    ]


def malformed_reason(line: Column | str) -> Column:
    """Why a line is malformed, or NULL for a well-formed line.

    Well formed means exactly four non-empty pieces and a first piece that is
    an ISO 8601 instant with an offset.
    """
    value = _col(line)
    pieces = tokens(value)
    n = F.size(pieces)
    any_empty = F.exists(pieces, lambda p: p == F.lit(""))
    return (
        F.when(value == F.lit(""), F.lit(REASON_EMPTY))
        .when(n < 4, F.lit(REASON_TOO_FEW))
        .when(n > 4, F.lit(REASON_TOO_MANY))
        .when(any_empty, F.lit(REASON_EMPTY_FIELD))
        .when(~is_iso_instant(token(pieces, 0)), F.lit(REASON_BAD_TIMESTAMP))
    )
