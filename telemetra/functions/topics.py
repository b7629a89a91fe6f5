"""Topic-path expressions: levels, routes, devices and MQTT subscription filters.

A device path is an MQTT topic such as ``data/north/line-1/dev-7``. The bridge
routes it to the Kafka topic ``k_`` + the first three levels joined with nothing
(``k_datanorthline-1``); paths with fewer than three levels are not routed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUTE_PREFIX = "k_"  # prefix of every Kafka topic the bridge writes
ROUTE_DEPTH = 3      # levels that make up a route


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def levels(topic) -> Column:
    """The path split on '/', empty levels kept (``/a/b`` has three)."""
    return F.split(_col(topic), "/", -1)


def depth(topic) -> Column:
    return F.size(levels(topic))


def has_route_depth(topic, min_levels: int = ROUTE_DEPTH) -> Column:
    """True when the path has at least ``min_levels`` levels; NULL paths fail."""
    return F.coalesce(depth(topic) >= min_levels, F.lit(False))


def route_topic(topic) -> Column:
    """``k_`` + the first three levels joined with nothing, NULL for shallow paths."""
    parts = levels(topic)
    return F.when(
        depth(topic) >= ROUTE_DEPTH,
        F.concat(F.lit(ROUTE_PREFIX), *[parts.getItem(i) for i in range(ROUTE_DEPTH)]),
    )


def route_prefix(topic) -> Column:
    """The first three levels joined by '/', NULL for shallow paths."""
    return F.when(depth(topic) >= ROUTE_DEPTH,
                  F.array_join(F.slice(levels(topic), 1, ROUTE_DEPTH), "/"))


def first_level(topic) -> Column:
    """Text before the first '/', the whole path when there is none."""
    return F.substring_index(_col(topic), "/", 1)


def device_of(topic) -> Column:
    """The path with its first level removed (text after the first '/')."""
    t = _col(topic)
    pos = F.instr(t, "/")
    return F.when(pos > 0, t.substr(pos + 1, F.length(t))).otherwise(F.lit(""))


# ---------------------------------------------------------------- MQTT filters

def split_filter_list(sub_topics: str | None) -> list[str]:
    """Items of a comma-separated filter list, trimmed of spaces, empty ones dropped."""
    if sub_topics is None:
        return []
    return [item.strip(" ") for item in sub_topics.split(",") if item.strip(" ")]


def filter_regex(mqtt_filter: str) -> str | None:
    """A Java regex matching exactly the paths an MQTT filter matches.

    ``+`` matches one level (possibly empty), a final ``#`` the parent level and
    everything below it, other levels literally and case-sensitively. Malformed
    filters (a wildcard sharing its level, ``#`` not last) give None: they match
    nothing. Filters whose first level is a wildcard never match ``$`` paths.
    """
    parts = mqtt_filter.split("/")
    for i, part in enumerate(parts):
        if ("+" in part or "#" in part) and part not in ("+", "#"):
            return None
        if part == "#" and i != len(parts) - 1:
            return None
    out = []
    for i, part in enumerate(parts):
        if part == "#":
            out.append(".*" if i == 0 else None)
        elif part == "+":
            out.append("[^/]*")
        else:
            out.append(re.escape(part))
    if parts[-1] == "#" and len(parts) > 1:
        body = "/".join(out[:-1]) + "(?:/.*)?"
    else:
        body = "/".join(out)
    guard = "(?!\\$)" if parts[0] in ("+", "#") else ""
    return "(?s)^" + guard + body + "(?!.)"  # ``$`` would also match before a final line break


def matches_any(topic, filters: list[str]) -> Column:
    """True when the path matches at least one filter of the list."""
    regexes = [r for r in (filter_regex(f) for f in filters) if r is not None]
    if not regexes:
        return F.lit(False)
    combined = "|".join("(?:" + r[len("(?s)"):] + ")" for r in regexes)
    return F.coalesce(_col(topic).rlike("(?s)" + combined), F.lit(False))


def filter_shape(mqtt_filter) -> Column:
    """Where a filter has wildcards: a character per level, ``=`` for a literal one. NULL for malformed filters.

    ``data/+/line-1/#`` has the shape ``=+=#``.
    """
    shape = F.array_join(F.transform(levels(mqtt_filter), lambda level: F.when(level.isin("+", "#"), level)
                                     .when(~level.rlike("[+#]"), "=").otherwise("!")), "")
    return F.when(shape.rlike("^[=+]*#?$"), shape)


def literal_levels(path_levels: Column, shape: str) -> Column:
    """The levels, joined by '/', that a filter of this shape compares literally."""
    return F.concat_ws("/", F.array([path_levels[i] for i, kind in enumerate(shape) if kind == "="])
                       if "=" in shape else F.lit(""))


def fits_shape(topic, shape: str) -> Column:
    """True where a path has as many levels as filters of this shape match, and no ``$`` under a leading wildcard."""
    wanted = depth(topic) >= len(shape) - 1 if shape.endswith("#") else depth(topic) == len(shape)
    return wanted if shape.startswith("=") else wanted & ~_col(topic).startswith("$")
