"""Wall-clock helpers: time-of-day parsing, Spanish weekday names, 12-hour labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tankbooks.functions.text import strip_ws

# Spanish weekday names, Monday first, as the traffic screens show them.
WEEKDAYS = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]

# Opening hours covered by the traffic reports, first and last hour included.
FIRST_HOUR = 9
LAST_HOUR = 21

# H:MM or H:MM:SS, hour 0-23, minutes and seconds 00-59: one regex checks every range.
TIME_OF_DAY = r"^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$"


def clock_hour(time_col: Column | str) -> Column:
    """Hour of an 'H:MM' or 'H:MM:SS' text (validated in full), else NULL."""
    t = strip_ws(time_col)
    return F.when(t.rlike(TIME_OF_DAY), F.substring_index(t, ":", 1).cast("int"))


def day_ts(date_col: Column | str, time_col: Column | str) -> Column:
    """Local timestamp from a date and an 'H:MM' or 'H:MM:SS' text; NULL when either fails.

    One regex validates the text, so the parts can be read with plain
    substring functions and ``make_timestamp_ntz`` never sees an out-of-range value.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    t = strip_ws(time_col)
    minute = F.substring_index(F.substring_index(t, ":", 2), ":", -1)
    second = F.when(F.size(F.split(t, ":")) == 3, F.substring_index(t, ":", -1)).otherwise(F.lit("0"))
    return F.when(
        t.rlike(TIME_OF_DAY) & d.isNotNull(),
        F.make_timestamp_ntz(
            F.year(d), F.month(d), F.dayofmonth(d),
            F.substring_index(t, ":", 1).cast("int"), minute.cast("int"), second.cast("int"),
        ),
    )


def weekday_es(ts: Column | str) -> Column:
    """Spanish weekday name of a date or timestamp, Monday = 'Lunes'."""
    c = F.col(ts) if isinstance(ts, str) else ts
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    return F.element_at(names, F.weekday(c) + 1)


def hour_label(hour: Column | str) -> Column:
    """12-hour clock label: 9 gives '9:00 AM', 12 '12:00 PM', 21 '9:00 PM'."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return (
        F.when(h < 12, F.concat(h.cast("string"), F.lit(":00 AM")))
        .when(h == 12, F.lit("12:00 PM"))
        .otherwise(F.concat((h - 12).cast("string"), F.lit(":00 PM")))
    )


def clock_text(ts: Column | str) -> Column:
    """'HH:MM:SS' of a timestamp, as the journal stores times."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "HH:mm:ss")
