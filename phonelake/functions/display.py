"""Derived display columns: time renderings, initials, previews, direction, handles, search match."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations as displayed, January first.
MONTH_LABELS: tuple[str, ...] = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _hour12(ts: Column) -> Column:
    h = F.hour(ts) % 12
    return F.when(h == 0, 12).otherwise(h)


def _ampm(ts: Column) -> Column:
    return F.when(F.hour(ts) < 12, "AM").otherwise("PM")


def long_time(ts: Column | str) -> Column:
    """'MMM dd, hh:mm a' in English, built from the timestamp's fields so no zone applies."""
    ts = _col(ts)
    month = F.element_at(F.array(*[F.lit(m) for m in MONTH_LABELS]), F.month(ts))
    return F.when(
        ts.isNotNull(),
        F.concat(
            month,
            F.lit(" "),
            F.lpad(F.dayofmonth(ts).cast("string"), 2, "0"),
            F.lit(", "),
            F.lpad(_hour12(ts).cast("string"), 2, "0"),
            F.lit(":"),
            F.lpad(F.minute(ts).cast("string"), 2, "0"),
            F.lit(" "),
            _ampm(ts),
        ),
    )


def iso_text(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' built from the timestamp's fields, NULL for NULL."""
    ts = _col(ts)

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.when(
        ts.isNotNull(),
        F.concat(
            F.lpad(F.year(ts).cast("string"), 4, "0"), F.lit("-"), two(F.month(ts)), F.lit("-"),
            two(F.dayofmonth(ts)), F.lit(" "), two(F.hour(ts)), F.lit(":"), two(F.minute(ts)),
            F.lit(":"), two(F.second(ts)),
        ),
    )


def clock_time(ts: Column | str) -> Column:
    """'h:mm a' such as '3:07 PM'; 'Invalid Date' for a NULL time."""
    ts = _col(ts)
    return F.when(ts.isNull(), F.lit("Invalid Date")).otherwise(
        F.concat(
            _hour12(ts).cast("string"),
            F.lit(":"),
            F.lpad(F.minute(ts).cast("string"), 2, "0"),
            F.lit(" "),
            _ampm(ts),
        )
    )


def null_as_empty(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(""))


def initial(name: Column | str) -> Column:
    """First code point of the name, upper-cased (may lengthen, 'ß' -> 'SS'); '' for NULL or ''."""
    return F.upper(F.substring(null_as_empty(name), 1, 1))


def initials(name: Column | str) -> Column:
    """First character of every piece between single spaces, upper-cased and joined."""
    pieces = F.split(null_as_empty(name), " ")
    return F.array_join(F.transform(pieces, lambda p: F.upper(F.substring(p, 1, 1))), "")


def preview(text: Column | str, length: int = 30) -> Column:
    """The first ``length`` code points of the text, '' when NULL."""
    return F.substring(null_as_empty(text), 1, length)


def direction(is_outgoing: Column) -> Column:
    return F.when(is_outgoing, F.lit("outgoing")).otherwise(F.lit("incoming"))


def handle(phone: Column | str, email: Column | str) -> Column:
    """Phone unless NULL or '', then email, then ''."""
    phone, email = _col(phone), _col(email)
    return F.when(phone.isNull() | (phone == ""), null_as_empty(email)).otherwise(phone)


def ascii_lower(c: Column) -> Column:
    """The text with only A-Z folded to lower case."""
    return F.translate(c, _UPPER, _LOWER)


def lower_text(text: str) -> str:
    """:func:`ascii_lower` of a Python string."""
    return text.translate(str.maketrans(_UPPER, _LOWER))


def like_pattern(term: str) -> str:
    """LIKE pattern for a containment search: ASCII letters lowered, backslash literal."""
    return "%" + lower_text(term).replace("\\", "\\\\") + "%"


def like_folded(c: Column | str, term: str) -> Column:
    """True when the column contains ``term`` with only A-Z folded to lower case.

    '%' and '_' in the term stay wildcards ('_' matches a newline too); NULL never matches.
    """
    return F.coalesce(ascii_lower(_col(c)).like(like_pattern(term)), F.lit(False))
