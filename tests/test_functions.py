"""Column-expression building blocks: durations, dates, paths and text cleaning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from confab.functions.dates import iso_timestamp_date, parse_instant, parse_manifest_date, strict_iso_date
from confab.functions.durations import label_minutes, seconds_label
from confab.functions.paths import call_id_from_path, safe_title
from confab.functions.text import decode_entities, ustrip


def one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).collect()[0].r


@pytest.mark.parametrize(
    "label,minutes",
    [
        ("8 mins", 8), ("15min", 15), ("2h", 120), ("1h 30mins", 90), ("1 hour 30 mins", 90),
        ("1h 30m", 60), ("1.5 mins", 15), ("1.5h", None), ("45m", None), ("90", None),
        ("0 mins", None), ("", None), (None, None), ("47 MINS", 47), ("1H 5MIN", 65),
    ],
)
def test_label_minutes(spark, label, minutes):
    assert one(spark, label_minutes, label) == minutes


@pytest.mark.parametrize(
    "seconds,label",
    [(None, "0 mins"), (0.0, "0 mins"), (59.0, "0 mins"), (-5.0, "0 mins"), (3599.0, "59 mins"),
     (3600.0, "1h 0m"), (5400.0, "1h 30m"), (687.0, "11 mins")],
)
def test_seconds_label(spark, seconds, label):
    assert one(spark, seconds_label, seconds, "double") == label


@pytest.mark.parametrize(
    "text,iso",
    [("Jul 1, 2025", "2025-07-01"), ("2025-7-1", "2025-07-01"), ("01/07/2025", "2025-07-01"),
     ("July 1, 2025", None), ("2025-07-01x", None), (None, None)],
)
def test_manifest_dates(spark, text, iso):
    out = one(spark, parse_manifest_date, text)
    assert (out.isoformat() if out else None) == iso


def test_strict_iso_date_rejects_loose_and_impossible_days(spark):
    assert one(spark, strict_iso_date, "2024-02-29").isoformat() == "2024-02-29"
    for bad in ["2024-1-5", "2024-02-30", "", "20240105", "2024-01-05 "]:
        assert one(spark, strict_iso_date, bad) is None


def test_timestamp_day_is_not_shifted(spark):
    assert one(spark, iso_timestamp_date, "2021-09-16T23:30:00-03:00").isoformat() == "2021-09-16"
    assert one(spark, iso_timestamp_date, "2025-01-18T13:56:39Z").isoformat() == "2025-01-18"
    assert one(spark, iso_timestamp_date, "não é data") is None
    assert one(spark, iso_timestamp_date, "2025-13-01T00:00:00Z") is None


def test_parse_instant_treats_z_as_utc(spark):
    ts = one(spark, parse_instant, "2025-07-05T23:22:10Z")
    assert ts.isoformat().startswith("2025-07-05T23:22:10")
    assert one(spark, parse_instant, "garbage") is None


@pytest.mark.parametrize(
    "path,call_id",
    [
        ("downloads/2025-05-21 - 100581722/Gunhi - 2025-05-21 - 100581722.html", 100581722),
        ("downloads/2025-05-21 - 100581722x/a.html", 100581722),
        ("downloads/Gunhi - 2025-05-21 - 100581722_final.json", None),
        ("downloads/2025-05-21 - abc/a.html", None),
        ("a.html", None),
        ("downloads/Título ção - 2025 - 7/x y.json", 7),
    ],
)
def test_call_id_from_path(spark, path, call_id):
    assert one(spark, call_id_from_path, path) == call_id


def test_safe_title(spark):
    assert one(spark, safe_title, "a/b:c?") == "a_b_c_"
    assert one(spark, safe_title, '  <x>|"y"*\\ \t') == '_x___y___'
    long = "a" * 79 + "?" + "b" * 5
    assert one(spark, safe_title, long) == "a" * 79
    assert one(spark, safe_title, "x" * 80) == "x" * 80


def test_ustrip_removes_unicode_space(spark):
    assert one(spark, ustrip, " \t Ana Lima  \n") == "Ana Lima"


def test_decode_entities_once(spark):
    assert one(spark, decode_entities, "&amp;quot;") == "&quot;"
    assert one(spark, decode_entities, "{&quot;a&quot;: &#39;b&#x27;}") == "{\"a\": 'b'}"
    assert one(spark, decode_entities, "caf&#233; &eacute; &lt;p&gt; &bogus; a & b") == "café é <p> &bogus; a & b"
    assert one(spark, decode_entities, "&#128512;") == "\U0001F600"
    assert one(spark, decode_entities, "plain") == "plain"


def test_short_units_option(spark):
    def short(label):
        return spark.createDataFrame([(label,)], "v string").select(label_minutes(F.col("v"), accept_short_units=True).alias("r")).collect()[0].r

    assert short("1h 30m") == 90 and short("45m") == 45 and short("8 mins") == 8 and short("2h") == 120


def test_entities_decode_as_html_does(spark):
    import html
    from html.entities import html5

    names = [f"a&{name}b" for name in html5] + [f"&{name}" for name in html5]
    numbers = [f"&#{z}{n};x" for z in ("", "00000000") for n in (0, 1, 9, 11, 13, 34, 127, 128, 129, 159, 160, 55296, 64976, 65534, 65535, 128512, 1114111, 1114112, 10**20)]
    hexes = [f"&#{x}{n}{end}" for x in ("x", "X000000") for n in ("22", "7b", "1F600", "110000", "F" * 30) for end in (";", "", " g", "g;")]
    others = ["&", "&&amp;&", "&amp;quot;", "&notit;", "&nosuch;", "&copyright", "&#", "&#x;", "&#34", "a&lt", "&amp ;", "é&eacute;;", ""]
    texts = [t for t in names + numbers + hexes + others]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", decode_entities(F.col("t")).alias("d")).collect()
    wrong = [(r.t, r.d, html.unescape(r.t)) for r in rows if r.d != html.unescape(r.t)]
    assert not wrong, wrong[:20]
