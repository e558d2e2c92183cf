"""Invoice time parsing and calendar columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Invoice times are written month/day/year hour:minute, month/day/hour unpadded or padded.
INVOICE_TIME_FORMAT = "M/d/yyyy H:mm"


def parse_invoice_time(c: Column) -> Column:
    """Text to a zone-less timestamp; a value that does not parse fails the query."""
    return F.to_timestamp_ntz(c, F.lit(INVOICE_TIME_FORMAT))


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Year, Month, Day, Hour, DayOfWeek (Monday = 0) and the Saturday/Sunday flag."""
    dow = F.weekday(ts)
    return {
        "Year": F.year(ts),
        "Month": F.month(ts),
        "Day": F.dayofmonth(ts),
        "Hour": F.hour(ts),
        "DayOfWeek": dow,
        "Weekend": dow.isin(5, 6).cast("int"),
    }
