"""Date and timestamp parsing and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark datetime patterns and the whole-text shape each must have. The shape
# check keeps the parser from accepting extra digits or trailing text.
DATE_FORMAT_SHAPES = {
    "yyyy-M-d": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z",
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z",
    "yyyy/M/d": r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z",
    "d-M-yyyy": r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z",
}

# The date formats tried in order when repairing order dates.
ORDER_DATE_FORMATS = ["yyyy-M-d", "M/d/yyyy", "yyyy/M/d", "d-M-yyyy"]

# Accepted timestamp texts: (whole-text shape, date pattern of the date part). A time of day, when
# present, sits at characters 12-19 as HH:mm:ss.
TIMESTAMP_FORMATS = {
    "yyyy-MM-dd": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    "yyyy-MM-dd HH:mm:ss": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z", "yyyy-MM-dd"),
    "yyyy-MM-dd'T'HH:mm:ss'Z'": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z", "yyyy-MM-dd"),
    "M/d/yyyy": (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "M/d/yyyy"),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parse_date(c: Column, fmt: str) -> Column:
    shape = DATE_FORMAT_SHAPES.get(fmt)
    parsed = F.try_to_date(c, fmt)
    return F.when(c.rlike(shape), parsed) if shape else parsed


def parse_date_strict(c: Column | str, fmt: str = "yyyy-M-d") -> Column:
    """Parse a date whose whole text has the given format and is a real calendar date."""
    return _parse_date(_col(c), fmt)


def parse_date_formats(c: Column | str, formats: list[str] | None = None) -> Column:
    """The first format (in order) that parses the whole text, else NULL."""
    c = _col(c)
    formats = ORDER_DATE_FORMATS if formats is None else formats
    return F.coalesce(*[_parse_date(c, f) for f in formats])


def parse_timestamp_formats(c: Column | str, formats: list[str] | None = None) -> Column:
    """Text to ``timestamp_ntz`` by the first matching whole-text format, else NULL.

    The date part is parsed as a date and the checked time of day added as
    an interval, so the result is the written wall-clock time whatever the
    session time zone.
    """
    c = _col(c)
    outs = []
    for fmt in formats or list(TIMESTAMP_FORMATS):
        shape, date_fmt = TIMESTAMP_FORMATS[fmt]
        has_time = "HH" in fmt
        date_text = F.substring(c, 1, 10) if has_time else c
        day = F.try_to_date(date_text, date_fmt).cast("timestamp_ntz")
        if has_time:
            seconds = (
                F.substring(c, 12, 2).cast("int") * 3600
                + F.substring(c, 15, 2).cast("int") * 60
                + F.substring(c, 18, 2).cast("int")
            )
            day = day + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
        outs.append(F.when(c.rlike(shape), day))
    return F.coalesce(*outs)


def format_month(c: Column | str) -> Column:
    """Year-month label ``yyyy-MM``."""
    return F.date_format(_col(c), "yyyy-MM")


def trunc_month(c: Column | str) -> Column:
    """First day of the month as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end`` (midnights crossed)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))
