"""Cell parsers against plain Python readings of the same rules, on generated messy text.

The generated cells are made up for the test: digits, signs, points, commas,
slashes, dashes, letters and white space in any order.
"""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tankbooks.functions.clock import clock_hour
from tankbooks.functions.text import parse_decimal, parse_int, parse_ymd_date, strip_ws

WS = " \t\n\x0b\f\r"
DEC = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
INT = re.compile(r"[+-]?[0-9]+")
YMD = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")
HM = re.compile(r"([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?")

cells = st.lists(
    st.one_of(
        st.text(alphabet="0123456789+-.,:/ \tnd", max_size=12),
        st.from_regex(r"\s?[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\s?", fullmatch=True),
        st.from_regex(r"\s?[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?\s?", fullmatch=True),
        st.none(),
    ),
    min_size=1,
    max_size=60,
)


def py_decimal(t):
    s = None if t is None else t.strip(WS)
    if s is None or not DEC.fullmatch(s) or len(s.lstrip("+-").split(".")[0]) > 14:
        return None
    return round(float(s), 4)


def py_int(t):
    s = None if t is None else t.strip(WS)
    return int(s) if s is not None and INT.fullmatch(s) and len(s) < 18 else None


def py_date(t):
    s = None if t is None else t.strip(WS)
    m = YMD.fullmatch(s) if s is not None else None
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def py_hour(t):
    s = None if t is None else t.strip(WS)
    return int(s.split(":")[0]) if s is not None and HM.fullmatch(s) else None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=cells)
def test_parsers_agree_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        "t",
        strip_ws("t").alias("s"),
        parse_decimal("t").alias("d"),
        parse_int("t").alias("i"),
        parse_ymd_date("t").alias("y"),
        clock_hour("t").alias("h"),
    ).collect()
    for r in rows:
        t = r["t"]
        assert r["s"] == (None if t is None else t.strip(WS))
        got_d = None if r["d"] is None else round(float(r["d"]), 4)
        assert got_d == py_decimal(t), t
        assert r["i"] == py_int(t), t
        assert r["y"] == py_date(t), t
        assert r["h"] == py_hour(t), t
