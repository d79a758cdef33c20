"""Parsing of money, time stamps and integers from landed text; NULL on failure."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.config import EVENT_TIME_LAYOUTS, STAMP_LAYOUT


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(c) -> Column:
    """Keep only ASCII digits and dots and read the rest as a double.

    The sign and thousands separators are dropped, so ``-5.00`` gives 5.0 and
    ``12,50`` gives 1250.0; text that is empty or not a number gives NULL.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9.]", "")
    return F.when(digits != "", digits.try_cast("double"))


def parse_event_time(c, layouts=EVENT_TIME_LAYOUTS) -> Column:
    """The first layout that parses the whole text, as a zoneless UTC time."""
    return F.coalesce(*[F.try_to_timestamp(_col(c), F.lit(fmt)) for fmt in layouts])


def parse_stamp(c, layout=STAMP_LAYOUT) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` stamp, else NULL."""
    return F.try_to_timestamp(_col(c), F.lit(layout))


def parse_long(c) -> Column:
    """The text read as a whole integer, else NULL."""
    return _col(c).try_cast("bigint")
