"""Screen captures against the blocklist as of their fetch time, using only built-in Spark functions.

An entry matches a host and its subdomains, optionally restricted to a path prefix:
``example.com`` or ``example.com/forum``. Only complete host labels and path segments match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmart.functions.columns import null_to_zero
from dealmart.operators.joins import prefilter_by_join_key, salted_join
from dealmart.operators.reshape import union_by_name
from dealmart.operators.timeline import Timeline, lead_value, last_non_null
from dealmart.sources.scratch import materialize

# Ordered from lowest to highest precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, the host, an optional port, and the path.
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]/]+\]|[^/?#:\s]++)(?::\d*)?(/[^?#]*)?(?:[?#]|\s*$)"
)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert blocklist entries to ``[valid_from, valid_to)`` intervals, with a null ``valid_to`` if open-ended.

    An entry has ``pattern``, ``action``, ``category``, ``listed_at`` and a nullable ``expires_at``. It is valid until
    it expires or the next entry for its pattern supersedes it; ``remove`` only closes the previous interval.
    Entries without a host, a timestamp or a known action are dropped. Duplicate entries yield one interval.
    """
    labels = _host_labels("pattern")
    segments = _path_segments("pattern")
    valid_entries = entries.select(
        _build_pattern(labels, segments).alias("pattern"),
        F.size(labels).alias("n_labels"),
        F.size(segments).alias("n_segments"),
        F.array_position(F.lit(list(ACTIONS)), F.col("action")).alias("precedence"),
        F.col("listed_at").alias("valid_from"),
        "action",
        "category",
        "expires_at",
    ).where("n_labels > 0 AND precedence > 0 AND valid_from IS NOT NULL")
    order_by = [
        "valid_from",
        "precedence",
        F.isnull("expires_at"),
        "expires_at",
        "category",
    ]
    versions = (
        Timeline.of(valid_entries, ["pattern"], order_by)
        .measure(replaced_at=lead_value("valid_from"))
        .rows()
    )
    intervals = versions.withColumn("valid_to", F.least("expires_at", "replaced_at"))
    effective_intervals = intervals.where(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )
    return effective_intervals.drop("precedence", "expires_at", "replaced_at")


def screen_captures(
    captures: DataFrame, entries: DataFrame, id_column: str = "page_id"
) -> DataFrame:
    """Return each capture's id, ``url``, ``fetched_at``, ``host``, ``blocked`` flag and matching blocklist entry.

    Among the entries active at fetch time, the longest host match takes precedence, then the longest path. The
    entry is returned as ``pattern``, ``action``, ``category`` and ``valid_from``, all null if nothing matches. Hosts
    are case-insensitive and paths are case-sensitive. Captures without a parseable URL or a timestamp are not blocked.
    Duplicate rows are retained, and other columns are ignored.

    Each capture is exploded into its candidate patterns. These lookups are unioned with the intervals, sorted by
    time and forward-filled with the latest entry, so lookup cost does not grow with a pattern's number of versions.
    """
    intervals = materialize(validity_intervals(entries))
    max_labels, max_segments = intervals.agg(
        null_to_zero(F.max("n_labels")), null_to_zero(F.max("n_segments"))
    ).first()
    captures = captures.select(id_column, "url", "fetched_at")

    # Labels and segments beyond the maximum entry depth cannot affect a match, so truncate them to share lookups.
    labels = F.col("labels")
    segments = F.col("segments")
    parsed_captures = materialize(
        captures.withColumn("labels", _host_labels("url")).select(
            *captures.columns,
            F.nullif(F.array_join(labels, "."), F.lit("")).alias("host"),
            _take_last(labels, F.least(F.size(labels), F.lit(max_labels))).alias(
                "labels"
            ),
            F.slice(_path_segments("url"), 1, max_segments).alias("segments"),
        )
    )
    join_keys = ["labels", "segments", "fetched_at"]
    lookups = (
        parsed_captures.where((F.size(labels) > 0) & F.isnotnull("fetched_at"))
        .select(
            *join_keys, F.explode(F.sequence(F.lit(1), F.size(labels))).alias("height")
        )
        .select("*", F.explode(F.sequence(F.lit(0), F.size(segments))).alias("depth"))
        .select(
            *join_keys,
            _build_pattern(
                _take_last(labels, F.col("height")),
                F.slice(segments, 1, F.col("depth")),
            ).alias("pattern"),
        )
    )
    active_matches = _join_active_entries(
        prefilter_by_join_key(lookups, intervals, "pattern").distinct(), intervals
    )
    best_matches = active_matches.groupBy(*join_keys).agg(F.max("entry").alias("entry"))
    return salted_join(parsed_captures, best_matches, join_keys).select(
        *captures.columns,
        "host",
        F.col("entry.action").eqNullSafe("block").alias("blocked"),
        *[f"entry.{name}" for name in ("pattern", "action", "category", "valid_from")],
    )


def _join_active_entries(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each lookup to the ``entry`` active for its pattern at fetch time, dropping unmatched lookups."""
    entry = F.struct(
        "n_labels",
        "n_segments",
        "pattern",
        "action",
        "category",
        "valid_from",
        "valid_to",
    )
    changes = intervals.select(
        "pattern", F.col("valid_from").alias("fetched_at"), entry.alias("change")
    )
    timeline = Timeline.of(
        materialize(union_by_name([lookups, changes])),
        ["pattern"],
        ["fetched_at", F.isnull("change")],
    )
    matched = (
        timeline.measure(entry=last_non_null("change"))
        .rows()
        .where("change IS NULL AND entry IS NOT NULL")
    )
    return matched.where("entry.valid_to IS NULL OR fetched_at < entry.valid_to")


def _host_labels(url: str) -> Column:
    return F.array_remove(
        F.split(
            F.lower(F.regexp_extract(F.ifnull(url, F.lit("")), _URL_PATTERN, 1)), r"\."
        ),
        "",
    )


def _path_segments(url: str) -> Column:
    return F.array_remove(
        F.split(
            F.rtrim(F.regexp_extract(F.ifnull(url, F.lit("")), _URL_PATTERN, 2)), "/"
        ),
        "",
    )


def _take_last(items: Column, count: Column) -> Column:
    return F.slice(items, F.size(items) - count + 1, count)


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)
