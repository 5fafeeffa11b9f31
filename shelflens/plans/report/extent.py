"""Prune the source tables to the data needed by a table of requests.

Two filters are combined, both bounded in size regardless of the number of requests. ``RequestBounds`` builds literal
predicates that are pushed down to the scans to skip partitions and row groups. ``filter_to_requested_days`` then
drops, still within the scan task, observations whose date is not requested for their client and channel.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from shelflens.functions.columns import named_columns
from shelflens.functions.dates import in_ranges
from shelflens.operators.market import LISTING_KEY
from shelflens.operators.peer_lists import MONTH_KEY, CLIENT_CHANNEL_KEY
from shelflens.sources.tables import Tables

MAX_LISTED_VALUES = 5000
RANGES_PER_COLUMN = 64
CALENDAR_SLOTS = 1 << 20  # up to 32 bytes per slot
LISTING_SLOTS = 1 << 19  # 16 bytes per slot

_PRUNING_COLUMNS = {
    "observations": CLIENT_CHANNEL_KEY,
    "catalog": CLIENT_CHANNEL_KEY,
    "brands": CLIENT_CHANNEL_KEY,
    "peers": [*CLIENT_CHANNEL_KEY, *MONTH_KEY],
    "sellers": ["client_id"],
}


class RequestBounds:
    """Pruning bounds for the requests' clients, channels, peer-list months and dates from ``first_day`` to ``as_of``.

    Up to ``MAX_LISTED_VALUES`` entries are listed individually. Beyond that, they are merged into at most
    ``RANGES_PER_COLUMN`` ranges per column.
    """

    def __init__(self, requests: DataFrame, first_day: str) -> None:
        key_exprs = {name: name for name in CLIENT_CHANNEL_KEY} | {
            name: f"{name}(period_start)" for name in MONTH_KEY
        }
        bounds = {name: (expr, expr) for name, expr in key_exprs.items()}
        bounds["crawl_date"] = f"unix_date({first_day})", "unix_date(as_of)"
        stack_args = ", ".join(
            f"'{name}', BIGINT({low}), BIGINT({high})"
            for name, (low, high) in bounds.items()
        )
        ranges_df = requests.selectExpr(
            f"stack({len(bounds)}, {stack_args}) AS (name, low, high)"
        ).filter("low <= high")
        self._ranges = ranges_df.distinct().limit(MAX_LISTED_VALUES + 1).collect()
        if len(self._ranges) > MAX_LISTED_VALUES:
            self._ranges = _merge_ranges(ranges_df)

    def condition(self, *columns: str) -> str:
        """Build a literal predicate on ``columns`` that matches every row needed by any request."""
        return " AND ".join(map(self._condition, columns))

    def narrow(self, tables: Tables) -> Tables:
        """Filter the tables to the requested clients, channels and peer-list months, but not by observation date."""
        available_tables = {
            table_name: df
            for table_name in _PRUNING_COLUMNS
            if (df := getattr(tables, table_name)) is not None
        }
        pruned_tables = {
            table_name: df.filter(self.condition(*_PRUNING_COLUMNS[table_name]))
            for table_name, df in available_tables.items()
        }
        return replace(tables, **pruned_tables)

    def _condition(self, column: str) -> str:
        ranges = sorted(
            (low, high) for name, low, high in self._ranges if name == column
        )
        if column == "crawl_date" or not ranges:
            return in_ranges(column, ranges)
        if all(low == high for low, high in ranges):
            return f"{column} IN ({', '.join(str(low) for low, _ in ranges)})"
        return in_ranges(column, ranges, str)


def filter_to_requested_days(
    observations: DataFrame,
    requests: DataFrame,
    first_day: str,
    *period_starts: str,
    daily_from: str | None = None,
) -> DataFrame:
    """Keep observations dated from ``first_day`` to ``as_of`` of any request with the same client and channel.

    The dates of each client and channel are also split into spans that cross neither a window boundary nor any of
    the requests' ``period_starts``. Each row gets a ``span`` ID and an ``ends_span`` flag for the span's last date.
    If ``daily_from`` is given, ``is_charted`` flags dates between it and ``as_of`` for any request.

    Like a Bloom filter, the calendar bitmap has a fixed size and allows false positives but no false negatives.
    Client-channel pairs are hashed into shared slots, and dates 64 days apart share a bit. Collisions let extra
    rows through and shorten spans, neither of which affects the results.
    """
    slot_expr = (
        f"xxhash64(BIGINT(client_id), BIGINT(channel_id)) & {CALENDAR_SLOTS - 1}"
    )
    span_end_dates = [
        "as_of",
        *(f"date_sub({start}, 1)" for start in (first_day, *period_starts)),
    ]
    span_end_bits = [f"coalesce({_day_bit_expr(day)}, 0)" for day in span_end_dates]
    mask_aggs = named_columns(
        seen=f"bit_or({_day_range_mask_expr(first_day)})",
        ends=f"bit_or({' | '.join(span_end_bits)})",
    )
    crawl_date_bit = _day_bit_expr("crawl_date")
    span_cols = named_columns(
        span="(unix_date(crawl_date) & -64) + bit_count(ends & ~shiftleft(-1L, unix_date(crawl_date)))",
        ends_span=f"(ends & {crawl_date_bit}) <> 0",
    )
    if daily_from:
        mask_aggs += named_columns(
            charted=f"bit_or({_day_range_mask_expr(daily_from)})"
        )
        span_cols += named_columns(is_charted=f"(charted & {crawl_date_bit}) <> 0")
    calendar_df = (
        requests.filter(f"{first_day} <= as_of")
        .groupBy(*named_columns(slot=slot_expr))
        .agg(*mask_aggs)
    )
    filtered_df = observations.join(
        broadcast(calendar_df),
        F.expr(f"slot = ({slot_expr}) AND (seen & {crawl_date_bit}) <> 0"),
    )
    return filtered_df.select(*observations.columns, *span_cols)


def filter_to_listings(observations: DataFrame, listings: DataFrame) -> DataFrame:
    """Filter observations to ``listings`` using a Bloom filter of bounded size. False positives may remain."""
    key_hash = f"xxhash64({', '.join(f'STRING({name})' for name in LISTING_KEY)})"
    slot_expr = f"shiftrightunsigned({key_hash}, 6) & {LISTING_SLOTS - 1}"
    bit_expr = f"shiftleft(1L, INT({key_hash} & 63))"
    bloom_filter_df = listings.groupBy(*named_columns(slot=slot_expr)).agg(
        *named_columns(bits=f"bit_or({bit_expr})")
    )
    return observations.join(
        broadcast(bloom_filter_df),
        F.expr(f"slot = ({slot_expr}) AND (bits & {bit_expr}) <> 0"),
        "left_semi",
    )


def _day_bit_expr(day: str) -> str:
    """Return the SQL expression for a date's bit in a mask. The shift distance is taken modulo 64."""
    return f"shiftleft(1L, unix_date({day}))"


def _day_range_mask_expr(day: str) -> str:
    """Return the SQL bitmask for ``day`` through ``as_of``: one set bit per date, rotated to start at ``day``."""
    base_mask = f"shiftrightunsigned(-1L, 63 - least(datediff(as_of, {day}), 63))"
    offset = f"unix_date({day})"
    return f"IF({day} <= as_of, shiftleft({base_mask}, {offset}) | shiftrightunsigned({base_mask}, -{offset}), 0)"


def _merge_ranges(ranges_df: DataFrame) -> list[Row]:
    """For each ``name``, merge the ranges whose lower bounds fall in the same equal-width bucket."""
    bounds_df = ranges_df.groupBy("name").agg(
        *named_columns(lowest="DOUBLE(min(low))", highest="DOUBLE(max(low)) + 1")
    )
    bucket_cols = named_columns(
        part=f"width_bucket(low, lowest, highest, {RANGES_PER_COLUMN})"
    )
    grouped_ranges = ranges_df.join(broadcast(bounds_df), "name").groupBy(
        "name", *bucket_cols
    )
    return (
        grouped_ranges.agg(*named_columns(low="min(low)", high="max(high)"))
        .drop("part")
        .collect()
    )
