"""Scalar column expressions. All are built-in Spark expressions, so they stay in
whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses that the cleaned tables keep, exact text.
KEPT_STATUSES = ("delivered", "shipped")

# Every status the marketplace uses, exact text.
KNOWN_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "approved",
    "created",
)

# The five order milestones, in table order.
MILESTONES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Text accepted as a wall-clock instant: a date, optionally with a time.
WALL_CLOCK_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"

# Review score texts that name a valid score.
VALID_SCORES = ("1", "2", "3", "4", "5")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def packed_id(c: str | Column) -> Column:
    """An id as bytes, to move or compare it at less cost: 32 lower-case hexadecimal digits
    become 16 bytes. Any other text keeps its own bytes, with 17 zero bytes after them to tell
    the two apart. Different ids stay different; :func:`unpacked_id` gives the text back."""
    text = _col(c)
    short = F.when((F.octet_length(text) == 32) & (F.lower(text) == text), F.unhex(text))
    return F.coalesce(short, F.concat(text.cast("binary"), F.lit(bytes(17))))


def unpacked_id(c: str | Column) -> Column:
    """The text of a :func:`packed_id`."""
    packed = _col(c)
    return F.when(F.length(packed) == 16, F.lower(F.hex(packed))).otherwise(
        F.substring(packed, F.lit(1), F.length(packed) - 17).cast("string"))


def packed_time(c: str | Column) -> Column:
    """Text as bytes, to move it at less cost: ``YYYY-MM-DD HH:MM:SS`` becomes 7 bytes. Any other
    text keeps its own bytes, with 8 zero bytes after them. :func:`unpacked_time` gives the text back."""
    text = _col(c)
    short = F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), F.unhex(F.translate(text, "- :", "")))
    return F.coalesce(short, F.concat(text.cast("binary"), F.lit(bytes(8))))


def unpacked_time(c: str | Column) -> Column:
    """The text of a :func:`packed_time`."""
    packed = _col(c)
    return F.when(F.length(packed) == 7, F.regexp_replace(F.hex(packed), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6")).otherwise(
        F.substring(packed, F.lit(1), F.length(packed) - 8).cast("string"))


def strip_ws(c: str | Column) -> Column:
    """Remove outer white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def parse_wall_clock(c: str | Column) -> Column:
    """Text ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DD`` naming a real calendar
    instant becomes that wall-clock timestamp; any other text (impossible dates,
    other layouts, empty, blank) becomes NULL instead of failing the query."""
    c = _col(c)
    return F.when(
        c.rlike(WALL_CLOCK_TEXT),
        F.coalesce(
            F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")),
            F.try_to_timestamp(c, F.lit("yyyy-MM-dd")),
        ),
    )


def line_revenue(price: str | Column = "price", freight: str | Column = "freight_value") -> Column:
    """Revenue of one order line: price plus freight, NULL when either is NULL."""
    return _col(price) + _col(freight)


def review_score_value(c: str | Column = "review_score") -> Column:
    """A review score read as a number: outer white space removed, text that is
    not a number becomes NULL. No range check, so ``10`` reads as 10."""
    text = strip_ws(c)
    return F.when(text.rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"), text.try_cast("double"))


def valid_score_text(c: str | Column = "review_score") -> Column:
    """The integer score when the trimmed text is exactly one of 1 to 5, else NULL."""
    t = strip_ws(c)
    return F.when(t.isin(*VALID_SCORES), t.cast("int"))


def status_text(c: str | Column = "order_status") -> Column:
    """Status text folded for counting: outer white space removed, lower case."""
    return F.lower(strip_ws(c))


def month_text(ts: str | Column) -> Column:
    """Calendar month of a timestamp as ``YYYY-MM``; NULL stays NULL."""
    return F.date_format(_col(ts), "yyyy-MM")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end``; negative when end is earlier."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(3_600_000_000.0)


def days_between(start: str | Column, end: str | Column) -> Column:
    """Fractional days from ``start`` to ``end``; negative when end is earlier."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(86_400_000_000.0)
