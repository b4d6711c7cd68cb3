"""The lenient date reading agrees with a plain Python reading of the same grammar."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from innkeep.functions import dates

_GRAMMAR = re.compile(r"(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?", re.S | re.ASCII)


def python_reading(text):
    if text is None:
        return None
    m = _GRAMMAR.fullmatch(text.strip(" \t\n\r\f\v"))
    if not m:
        return None
    y, mo, d = int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1)
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


_piece = st.one_of(
    st.from_regex(r"\A\d{4}\Z"), st.from_regex(r"\A\d{1,3}\Z"), st.sampled_from(["-", "/", ".", " ", "T", ":", "\t"]),
    st.from_regex(r"\A(0?[1-9]|1[0-2])\Z"), st.from_regex(r"\A(0?[1-9]|[12]\d|3[01])\Z"),
    st.sampled_from(["2016", "2017", "0000", "2116", "02", "29", "30", "31", "13", "00", "x", "null", "",
                     "\x01", "\u00a0", "\u0967"]))
_date_like = st.one_of(
    st.lists(_piece, min_size=1, max_size=7).map("".join),
    st.builds(lambda y, m, d, tail: f"{y}-{m}-{d}{tail}",
              st.integers(1, 9999).map(lambda v: f"{v:04d}"), st.integers(0, 13), st.integers(0, 32),
              st.sampled_from(["", " ", "T10:00", " 10:00:00", "x", "  "])),
    st.none())


@settings(max_examples=6, deadline=None)
@given(st.lists(_date_like, min_size=50, max_size=300))
def test_lenient_reading_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r["i"]: r["d"] for r in df.select("i", dates.lenient_date("s").alias("d")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_reading(t), t
