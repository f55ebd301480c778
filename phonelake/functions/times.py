"""Parsing of the year-less export time format ``Mon DD, HH:MM AM``.

Exports write times without a year. A cell parses only when, after cleaning and collapsing
white space, it is an English three-letter month (any case), a space, a day of one or two
digits, a comma and a space, an hour 1-12, a colon, a minute 0-59, a space and AM or PM in
any case. The result is a zone-less timestamp in a fixed year (1900 by default, as the
original loader produced); dates that do not exist in that year, such as Feb 29 1900, are
NULL. The expression never raises, so it is safe under ANSI mode, and it does not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from phonelake.functions.cells import clean_cell, collapse_spaces

# English month abbreviations, January first.
MONTHS: tuple[str, ...] = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

_PATTERN = r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{1,2}:[0-9]{1,2} [AaPp][Mm]$"


def parse_export_time(raw: Column | str, year: int | Column = 1900, cleaned: bool = False) -> Column:
    """Zone-less timestamp of an export time cell, NULL when it does not fit the format.

    ``raw`` is the cell as delivered unless ``cleaned`` says it already went through
    :func:`phonelake.functions.clean_cell`.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    text = collapse_spaces(c if cleaned else clean_cell(c))
    ok = text.rlike(_PATTERN)
    # The pattern fixes where each part stands, so the parts are cut out without matching again.
    month_names = F.array(*[F.lit(m) for m in MONTHS])
    month = F.array_position(month_names, F.lower(F.substring(text, 1, 3))).try_cast("int")
    day = F.substring(F.substring_index(text, ",", 1), 5, 2).try_cast("int")
    hour = F.substring_index(F.substring_index(text, ", ", -1), ":", 1).try_cast("int")
    minute = F.substring_index(F.substring_index(text, ":", -1), " ", 1).try_cast("int")
    pm = F.upper(F.substring(text, -2, 2)) == "PM"
    hour24 = (hour % 12) + F.when(pm, 12).otherwise(0)
    y = year if isinstance(year, Column) else F.lit(year)
    valid = ok & (month > 0) & hour.between(1, 12) & minute.between(0, 59) & (day >= 1)
    ts = F.try_make_timestamp_ntz(y, month, day, hour24, minute, F.lit(0))
    return F.when(valid, ts)
