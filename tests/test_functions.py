import csv
import hashlib
import io
import random
from datetime import date

import pytest
from pyspark.sql.functions import col, struct

from tallyhouse.functions import times
from tallyhouse.functions.geography import great_circle_km
from tallyhouse.functions.keys import NULL_KEY_PART, surrogate_key
from tallyhouse.functions.money import cents
from tallyhouse.functions.text import place_key, words
from tests.made_up import parse_ts
from tests.support import assert_same_rows, make_df, make_session


def evaluate(spark, type_name, values, column_fn):
    df = make_df(spark, f"x {type_name}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


def test_cents_rounds_half_away_from_zero(spark):
    amounts = [29.99, 0.125, -0.125, 0.004, 0.0, None, float("nan"), float("inf")]
    assert evaluate(spark, "double", amounts, cents) == [
        2999,
        13,
        -13,
        0,
        0,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Kathmandu"])
def test_time_functions_ignore_session_time_zone(spark, zone):
    intervals = [
        (parse_ts("2017-10-15 00:30:00"), parse_ts("2017-10-17 00:30:00")),
        (parse_ts("1969-12-31 23:59:59.900"), parse_ts("1970-01-01 00:00:00.100")),
    ]
    df = make_df(
        make_session(spark, {"spark.sql.session.timeZone": zone}),
        "a timestamp_ntz, b timestamp_ntz",
        intervals,
    )
    assert df.select(
        times.seconds_between("a", "b"), times.hour_start("a"), times.year_month("a")
    ).collect() == [
        (172_800, parse_ts("2017-10-15 00:00"), "2017-10"),
        (1, parse_ts("1969-12-31 23:00"), "1969-12"),
    ]


def test_weeks_start_on_sunday_and_names_are_padded(spark):
    def date_attributes(day):
        return struct(
            times.day_of_week(day),
            times.is_weekend(day),
            times.day_name(day),
            times.month_name(day),
        )

    assert evaluate(
        spark, "date", [date(2018, 5, 6), date(2017, 9, 6)], date_attributes
    ) == [
        (0, True, "Sunday   ", "May      "),
        (3, False, "Wednesday", "September"),
    ]


def test_surrogate_key_uses_placeholder_for_nulls(spark):
    df = make_df(spark, "id string, number int", [("order1", 1), ("order1", None)])
    assert [row[0] for row in df.select(surrogate_key("id", "number")).collect()] == [
        "8cfcff7de5924850626a736cb325383e",
        hashlib.md5(f"order1-{NULL_KEY_PART}".encode()).hexdigest(),
    ]


def test_place_key_normalizes_case_accents_and_whitespace(spark):
    spellings = ["São João", "SÃO-JOÃO", " sao \t-\njoao-", None]
    assert evaluate(spark, "string", spellings, place_key) == ["sao joao"] * 3 + [None]


def test_words_normalizes_case_and_whitespace(spark):
    assert evaluate(spark, "string", ["NÃO  veio,\n😞", " "], words) == [
        ["não", "veio", "😞"],
        [],
    ]


def test_great_circle_distances(spark):
    point_type = "struct<lat: double, lng: double>"
    origin = {"lat": 10.0, "lng": 20.0}
    targets = [origin, {"lat": 11.0, "lng": 20.0}, {"lat": -10.0, "lng": -160.0}, None]
    df = make_df(
        spark,
        f"a {point_type}, b {point_type}",
        [(origin, target) for target in targets],
    )
    assert_same_rows(
        df.select(great_circle_km(df.a, df.b)),
        [(0.0,), (111.195,), (20015.087,), (None,)],
        1e-5,
    )
