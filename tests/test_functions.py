from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallywick.functions import buckets, records, text, times
from tallywick.session import settings


def check(spark, expression, cases, data_type="string"):
    """Assert that ``expression`` over the ``value`` column maps each input in ``cases`` to its expected output."""
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    assert dict(df.select("value", expression).collect()) == cases


@pytest.fixture(params=["UTC", "Europe/Berlin"])
def any_zone(request, spark):
    with settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def test_tokens_are_lowercase_runs_of_ascii_word_characters(spark):
    cases = {
        "--a b,": ["a", "b"],
        "": [],
        "--": [],
        "Été naïve A_b 42": ["t", "na", "ve", "a_b", "42"],
        None: None,
    }
    check(spark, text.tokens("value"), cases)


def test_tokens_accepts_custom_separator(spark):
    check(spark, text.tokens("value", r"[^\p{L}]+"), {"Été, naïve!": ["été", "naïve"]})


def test_split_keeps_leading_and_drops_trailing_empty_strings(spark):
    cases = {"--a B,": ["", "a", "B"], "": [""], "--": [], "a\n": ["a"], None: None}
    check(spark, text.drop_trailing_empty_strings(text.split_text("value")), cases)


def test_strips_only_one_trailing_carriage_return(spark):
    check(
        spark,
        text.strip_trailing_cr("value"),
        {"a\r": "a", "a\r\r": "a\r", "\ra": "\ra", "\r": "", "": ""},
    )


def test_equivalent_iso_strings_parse_to_same_instant(spark, any_zone):
    iso_strings = [
        "2017-04-27T01:01:05Z",
        "2017-04-27T1:1:05Z",
        "2017-04-27T6:31:05+05:30",
        "2017-04-26T17:01:05-08:00",
    ]
    iso_strings += ["2017-04-27T20:01:05+19:00", "2017-04-22T21:02:05-99:59"]
    check(
        spark,
        times.epoch_seconds(times.parse_iso("value")),
        dict.fromkeys(iso_strings, 1493254865),
    )


def test_parse_iso_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        "2023-02-29T01:01:05Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T01:01:5Z",
        "2024-01-01T01:01:05",
        "",
        None,
    ]
    invalid_inputs += [
        "2024-01-01T01:01:05.1Z",
        "2024-01-01T01:01:05Z\n",
        "2024-01-01T01:01:05+05:60",
        "٢٠٢٤-01-01T01:01:05Z",
    ]
    check(spark, times.parse_iso("value"), dict.fromkeys(invalid_inputs))


def test_format_iso_uses_utc_even_in_dst_gap(spark, any_zone):
    cases = {
        1493258345: "2017-04-27T01:59:05.000Z",
        1711852200: "2024-03-31T02:30:00.000Z",
        None: None,
    }
    check(spark, times.format_iso(F.timestamp_seconds("value")), cases, "bigint")


def test_bucket_paths_use_calendar_year(spark, any_zone):
    path = buckets.bucket_path("out/", F.timestamp_seconds("value"), "yyyy/MM/dd/HH/")
    check(
        spark, path, {1735542249: "out/2024/12/30/07", 0: "out/1970/01/01/00"}, "bigint"
    )


def test_iso_weeks_use_week_based_year(spark, any_zone):
    cases = {1735516800: "2025-W01", 1735516799: "2024-W52"}
    check(spark, times.iso_week(F.timestamp_seconds("value")), cases, "bigint")


@pytest.mark.parametrize(
    ("kind", "value", "seconds"),
    [
        ("int", 86400, 86400),
        ("bigint", 10**13, None),
        ("string", "1970-01-02T0:0:00.5Z", 86400),
        ("date", date(1970, 1, 2), 86400),
        ("timestamp_ntz", datetime(1970, 1, 2), 86400),
    ],
)
def test_event_time_converts_supported_types(spark, any_zone, kind, value, seconds):
    df = spark.createDataFrame([(value,)], f"time {kind}")
    assert df.select(times.epoch_seconds(times.event_time(df))).first()[0] == seconds


def test_event_time_rejects_unsupported_types(spark):
    with pytest.raises(TypeError, match="boolean"):
        times.event_time(spark.range(1).withColumn("time", F.lit(True)))


def test_floor_to_rounds_toward_negative_infinity(spark):
    check(
        spark,
        times.floor_to("value", 3, offset=1),
        {0: -2, 1: 1, 3: 1, 4: 4, -3: -5},
        "bigint",
    )


def test_formatted_counts_round_trip(spark):
    for name in ("", records.COUNT_RECORD):
        parsed = records.parse_count(
            records.format_record("value", F.lit(7), name=name)
        )
        check(spark, parsed, {"to": ("to", 7), "To": None, "": None, "a,b": None})


def test_timed_counts_parse_with_free_text_in_word_and_dt(spark):
    cases = {
        "WordCountWithTime((é,1,2,x))": ("(é", 1, 2, "x)"),
        "WordCountWithTime(a,1234567890,2,x)": None,
        "": None,
    }
    check(spark, records.parse_timed_count("value"), cases)
