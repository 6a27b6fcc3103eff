"""UTC date and time fields derived from Unix timestamps in seconds.

Fields are computed arithmetically, so they are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfsense.settings import DAY, HOUR

# Serbian day and month names used in the shop's reports, starting from Monday and January.
DAY_NAMES = ("Ponedeljak", "Utorak", "Sreda", "Četvrtak", "Petak", "Subota", "Nedelja")
MONTH_NAMES = (
    "Januar",
    "Februar",
    "Mart",
    "April",
    "Maj",
    "Jun",
    "Jul",
    "Avgust",
    "Septembar",
    "Oktobar",
    "Novembar",
    "Decembar",
)


def utc_date(epoch_col: str = "created") -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(F.floor(F.col(epoch_col) / DAY).cast("int"))


def utc_hour(epoch_col: str = "created") -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.floor(F.pmod(epoch_col, F.lit(DAY)) / HOUR).cast("int")


def utc_weekday(epoch_col: str = "created") -> Column:
    """Return the UTC day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(utc_date(epoch_col))


def utc_month(epoch_col: str = "created") -> Column:
    """Return the UTC month, from 1 to 12."""
    return F.month(utc_date(epoch_col))


def utc_month_start(epoch_col: str = "created") -> Column:
    """Return the first day of the UTC month."""
    return F.trunc(utc_date(epoch_col), "month")


def year_month(date_col: str) -> Column:
    """Format a date as year and month, e.g. '2024-01'."""
    return F.format_string("%04d-%02d", F.year(date_col), F.month(date_col))


def utc_iso(epoch_col: str = "created") -> Column:
    """Format a Unix timestamp as ISO 8601 in UTC, e.g. '2024-01-05T09:03:00'."""
    minute = F.floor(F.pmod(epoch_col, F.lit(HOUR)) / 60)
    second = F.pmod(epoch_col, F.lit(60))
    date = utc_date(epoch_col).cast("string")
    return F.format_string(
        "%sT%02d:%02d:%02d", date, utc_hour(epoch_col), minute, second
    )


def day_name(weekday_col: str) -> Column:
    """Map a `utc_weekday` value to its day name."""
    return F.get(F.lit(list(DAY_NAMES)), F.col(weekday_col))


def month_name(month_col: str) -> Column:
    """Map a `utc_month` value to its month name."""
    return F.element_at(F.lit(list(MONTH_NAMES)), F.col(month_col))
