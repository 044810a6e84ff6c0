import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, try_to_timestamp

from loadledger.functions import times
from loadledger.orders import DATE_PATTERN
from tests.helpers import create_df, collect_rows


def apply_to_texts(spark, function, texts):
    df = create_df(spark, [(text,) for text in texts], "text string")
    return dict(collect_rows(df.select("text", function(col("text")).alias("result"))))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_utc_requires_exact_format(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    expected = {
        "02/29/20 10:00": datetime(2020, 2, 29, 10),
        "12/31/99 23:59": datetime(2099, 12, 31, 23, 59),
        "03/10/24 02:30": datetime(2024, 3, 10, 2, 30),
    }
    expected |= dict.fromkeys(["02/30/19 10:00", "04/19/19 24:00"])
    expected |= dict.fromkeys(["04/19/2019 08:46", "4/9/19 8:46"])
    expected |= dict.fromkeys(
        [" 04/19/19 08:46", "04/19/19 08:46\n", "٠٤/19/19 08:46", "", None]
    )

    assert (
        apply_to_texts(
            spark, lambda text: times.parse_utc(text, DATE_PATTERN), expected
        )
        == expected
    )


@pytest.mark.parametrize("pattern", [DATE_PATTERN, "dd/MM/yy mm:HH"])
def test_parse_utc_matches_try_to_timestamp(spark, settings, pattern):
    settings({"spark.sql.session.timeZone": "UTC"})
    rng = random.Random(1)
    samples = [
        [rng.randrange(limit) for limit in (33, 33, 100, 62, 62)] for _ in range(20_000)
    ]
    texts = ["{:02}/{:02}/{:02} {:02}:{:02}".format(*fields) for fields in samples]

    parsed = apply_to_texts(spark, lambda text: times.parse_utc(text, pattern), texts)

    assert parsed == apply_to_texts(
        spark, lambda t: try_to_timestamp(t, lit(pattern)), texts
    )
    assert 1000 < sum(value is not None for value in parsed.values()) < 19_000


def test_parse_near_miss_accepts_only_supported_formats(spark):
    expected = {
        " 4/9/19 8:46 ": datetime(2019, 4, 9, 8, 46),
        "04/19/2019": datetime(2019, 4, 19),
        "4/19/99 08:46:10": datetime(2099, 4, 19, 8, 46, 10),
        "2019-04-19 08:46:10": datetime(2019, 4, 19, 8, 46, 10),
    }
    expected |= dict.fromkeys(
        ["19/04/19", "04/19/1999", "4/9/19 24:00", "2019-04-19", "\t4/9/19"]
    )

    assert apply_to_texts(spark, times.parse_near_miss, expected) == expected


def test_parse_log_time(spark):
    expected = {
        "2024-03-10 02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500_000),
        "1969-12-31 23:59:59.999999": datetime(1969, 12, 31, 23, 59, 59, 999_999),
    }
    expected |= dict.fromkeys(["2024-03-10T02:30:00", "2024-03-10 02:30:00."])
    expected |= {"2023-02-29 00:00:00": None}

    assert apply_to_texts(spark, times.parse_log_time, expected) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Kiritimati"])
def test_day_and_month_use_utc_regardless_of_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    df = create_df(
        spark, [("1969-12-31 23:59:59.5",), ("2024-07-01 00:00:00",)], "text string"
    )
    parsed_df = df.select(times.parse_log_time(col("text")).alias("time"))
    derived_columns = times.utc_day(col("time")), times.month_key(col("time"))

    assert collect_rows(
        parsed_df.select(*derived_columns, times.time_text(parsed_df, "time"))
    ) == [
        (date(1969, 12, 31), "1969-12", "1969-12-31 23:59:59.5"),
        (date(2024, 7, 1), "2024-07", "2024-07-01 00:00:00"),
    ]
