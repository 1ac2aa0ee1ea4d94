"""Tests for parsing visit timestamps and signup dates. The malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.support import at, make_df, collect_as_dict
from visitloom.functions.times import parse_signup_day, parse_visit_time

VALID_TIMESTAMPS = {
    "2018-05-07": "2018-05-07 00:00",
    "  2018-05-07T04:28 ": "2018-05-07 04:28",
    "2018-05-07 04:28:45.5": "2018-05-07 04:28:45.5",
    "2018-05-07 04:28:45.123456999": "2018-05-07 04:28:45.123456",
    "2018-05-07T04:28:45Z": "2018-05-07 04:28:45",
    "2018-05-07 04:28:45+05:30": "2018-05-06 22:58:45",
    "2018-05-07 12:00:00.25-18:00": "2018-05-08 06:00:00.25",
    "2018-03-11 02:30:00": "2018-03-11 02:30",
    "2016-02-29": "2016-02-29 00:00",
    "1500-01-01 00:00:01Z": "1500-01-01 00:00:01",
    "1525667325249123999": "2018-05-07 04:28:45.249123",
    "0000000001525667325249123999": "2018-05-07 04:28:45.249123",
    "2018": "1970-01-01 00:00:00.000002",
    str(2**63 - 1): "2262-04-11 23:47:16.854775",
}
INVALID_TIMESTAMPS = [
    None,
    "",
    " ",
    "unknown",
    "now",
    "T04:28:45",
    "04:28:45",
    "2018-5-7",
    "2018-05",
    "2018-02-30",
    "2018-05-07 04",
    "2018-05-07 24:00:00",
    "2018-05-07 23:59:60",
    "2018-05-07 04:28Z",
    "2018-05-07 04:28:45.",
    "2018-05-07 04:28:45.1234567890",
    "2018-05-07 04:28:45+18:01",
    "2018-05-07 04:28:45 UTC",
    "2018-05-07\n",
    "\t2018-05-07",
    " 1525667325249123999",
    "-5",
    "²",
    "١٢٣",
    str(2**63),
]


def parse_texts(spark, texts, parser):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return collect_as_dict(df.withColumn("value", parser(col("text"))), "text", "value")


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_visit_time_uses_utc_regardless_of_session_config(
    spark, settings, zone, ansi
):
    settings({"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi})
    expected = {
        text: at(timestamp) for text, timestamp in VALID_TIMESTAMPS.items()
    } | dict.fromkeys(INVALID_TIMESTAMPS)
    assert parse_texts(spark, expected, parse_visit_time) == expected


def test_parse_signup_day_ignores_time_and_offset(spark):
    valid_dates = [
        "2018-05-12",
        " 2018-05-12 ",
        "2018-05-12T23:30:00-11:00",
        "2018-05-12 anything",
    ]
    invalid_dates = [
        None,
        "",
        "2018-05-123",
        "2018-05-12x",
        "2018-02-30",
        "12/05/2018",
        "1526083200",
    ]
    expected = dict.fromkeys(valid_dates, date(2018, 5, 12)) | dict.fromkeys(
        invalid_dates
    )
    assert parse_texts(spark, expected, parse_signup_day) == expected
