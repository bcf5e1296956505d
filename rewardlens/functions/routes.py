"""Route tagging: which campaign a request viewed and which reward it was issued.

A campaign view is ``GET /campaigns/{id}``; a reward issue is
``POST /rewards/{id}``.  The id is the third '/'-separated field of the path,
kept as text exactly as logged: ``/campaigns/12/x`` gives ``12``,
``/campaigns/`` gives ``''`` and a query string stays attached.  Methods and
prefixes are matched case-sensitively without trimming.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two tagged routes: (HTTP method, path prefix).
CAMPAIGN_VIEW = ("GET", "/campaigns/")
REWARD_ISSUE = ("POST", "/rewards/")
REWARD_VIEW = ("GET", "/rewards/")

# Decimal integer text, optional sign, leading zeros allowed.
DECIMAL_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches_route(method: Column | str, path: Column | str, route: tuple[str, str]) -> Column:
    """True when the request uses the route's method and its path starts with the prefix."""
    verb, prefix = route
    return (_col(method) == F.lit(verb)) & _col(path).startswith(prefix)


def path_field(path: Column | str, n: int) -> Column:
    """The n-th '/'-separated field of a path, counting from 1; '' when absent."""
    return F.split_part(_col(path), F.lit("/"), F.lit(n))


def route_id(method: Column | str, path: Column | str, route: tuple[str, str]) -> Column:
    """The id text of a request on ``route``; NULL for any other request."""
    return F.when(matches_route(method, path, route), path_field(path, 3))


def campaign_view_id(method: Column | str = "http_method", path: Column | str = "http_path") -> Column:
    return route_id(method, path, CAMPAIGN_VIEW)


def reward_issue_id(method: Column | str = "http_method", path: Column | str = "http_path") -> Column:
    return route_id(method, path, REWARD_ISSUE)


def strict_int(text: Column | str) -> Column:
    """INT value of decimal-integer text, NULL for anything else or out of range.

    Unlike a plain cast, surrounding spaces, fractions and query strings are
    not accepted: ``'01003'`` gives 1003, ``'12?ref=a'`` and ``''`` give NULL.
    """
    t = _col(text)
    return F.when(t.rlike(DECIMAL_INTEGER_PATTERN), t.try_cast("int"))
