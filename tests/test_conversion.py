"""Tests for column casting, resizing and calendar attributes."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from spanhouse import ColumnSpec, InvalidSpec, LoadSpec, Number, Text, ValuesDoNotFit
from spanhouse.functions.calendar import (
    calendar_columns,
    full_date_arabic,
    parse_full_date,
)
from spanhouse.functions.clock import seconds_between, to_micros
from spanhouse.functions.conversion import to_text
from spanhouse.operators.mapping import (
    cast_number,
    cast_text,
    resolve_conversions,
    map_columns,
    violation_reason,
    rename_columns,
    validate_values,
    resize_columns,
    select_columns,
)
from tests.helpers import at, second, setting, table, values


@pytest.fixture(params=["true", "false"])
def with_and_without_ansi(spark, request):
    with setting(spark, "spark.sql.ansi.enabled", request.param):
        yield


def make_single_column_df(spark, data_type, items):
    return table(spark, f"v {data_type}", [(item,) for item in items])


def get_rejection_reasons(df, target_type):
    reason = violation_reason(
        resolve_conversions(df.schema, [ColumnSpec("v", type=target_type)])
    )
    return values(df.select(reason.alias("reason")), "reason")


def test_string_to_number_rounds_half_away_from_zero(spark, with_and_without_ansi):
    cases = {
        "2.5": 3,
        "-2.5": -3,
        " 2.5 ": 3,
        "1e2": 100,
        "40.": 40,
        ".5": 1,
        "": None,
        None: None,
    }
    cases |= {
        "0e99": 0,
        "1e-99999999999": 0,
        "0." + "4" + "9" * 60: 0,
        "0" * 60 + "7": 7,
    }
    result_df = cast_number(make_single_column_df(spark, "string", cases), "v", 5)
    assert values(result_df, "v") == list(cases.values())


def test_invalid_values_report_rejection_reason(spark, with_and_without_ansi):
    string_df = make_single_column_df(
        spark, "string", ["999.4", "999.5", "1e99999999999", "x", " ", "๑๒", "5\n"]
    )
    assert get_rejection_reasons(string_df, Number(3)) == [
        None,
        "overflow",
        "overflow",
        *["not_a_number"] * 4,
    ]
    double_df = make_single_column_df(
        spark, "double", [2.5, float("nan"), float("inf"), None]
    )
    assert get_rejection_reasons(double_df, Number(3)) == [
        None,
        "not_a_number",
        "overflow",
        None,
    ]
    decimal_df = make_single_column_df(
        spark, "decimal(4,1)", [Decimal("-999.4"), Decimal("-999.5")]
    )
    assert get_rejection_reasons(decimal_df, Number(3)) == [None, "overflow"]


def test_text_length_is_measured_in_bytes(spark):
    string_df = make_single_column_df(spark, "string", ["abc", None, "", "abcd", "ไทย"])
    assert get_rejection_reasons(string_df, Text(3)) == [
        None,
        None,
        None,
        "too_long",
        "too_long",
    ]
    assert get_rejection_reasons(
        make_single_column_df(spark, "bigint", [-99, -100]), Text(3)
    ) == [None, "too_long"]
    assert get_rejection_reasons(
        make_single_column_df(spark, "date", [date(2024, 5, 5)]), Text(8)
    ) == ["too_long"]


def test_cast_text_formats_numbers_and_dates(spark, with_and_without_ansi):
    cases = {
        17.0: "17",
        100.0: "100",
        0.5: ".5",
        -0.5: "-.5",
        0.0: "0",
        1e7: "10000000",
    }
    cases |= {10.5: "10.5", 1e-8: ".00000001", -1e-11: "0"}
    assert values(
        cast_text(make_single_column_df(spark, "double", cases), "v"), "v"
    ) == list(cases.values())
    timestamp_df = make_single_column_df(
        spark, "timestamp_ntz", [at("2024-05-05 23:59:59"), at("1901-12-01"), None]
    )
    assert values(cast_text(timestamp_df, "v"), "v") == ["05-MAY-24", "01-DEC-01", None]


@pytest.mark.parametrize("value", [1e28, float("inf"), float("nan")])
def test_unformattable_float_is_null_in_to_text_and_raises_in_cast_text(spark, value):
    df = make_single_column_df(spark, "double", [value])
    assert df.select(to_text(F.col("v"), df.schema["v"].dataType)).first() == (None,)
    with pytest.raises(SparkRuntimeException, match="does not fit the column v"):
        cast_text(df, "v").collect()


def test_lazy_resize_raises_with_column_name_on_oversized_value(spark):
    with pytest.raises(SparkRuntimeException, match="does not fit the column v"):
        resize_columns(
            make_single_column_df(spark, "string", ["abcd"]), {"v": Text(3)}
        ).collect()


def test_validation_counts_invalid_rows_and_violations_per_column(spark):
    df = table(spark, "a string, b int", [("long", 100), ("long", 1), ("ok", None)])
    specs = [ColumnSpec("a", "x", Text(2)), ColumnSpec("b", "y", Number(2))]
    with pytest.raises(ValuesDoNotFit, match="2 in x, 1 in y") as exc_info:
        validate_values(df, resolve_conversions(df.schema, specs))
    assert exc_info.value.rows == 2


def test_safe_casts_skip_validation(spark):
    df = table(spark, "id bigint, day date", [])
    specs = [ColumnSpec("id", type=Number(22)), ColumnSpec("day", type=Text(9)), "id"]
    assert not any(
        conversion.problems for conversion in resolve_conversions(df.schema, specs)
    )


def test_select_and_rename_columns(spark):
    df = table(spark, "a int, `b.c` int, d string", [(1, 2, "")])
    assert select_columns(df, ["D", "b.c"]).columns == ["b.c", "d"]
    swapped_df = rename_columns(df, {"a": "d", "d": "a"})
    assert swapped_df.first().asDict() == {"d": 1, "b.c": 2, "a": ""}
    assert tuple(map_columns(df, ["d", ColumnSpec("b.c", "e")]).first()) == (None, 2)
    with pytest.raises(InvalidSpec, match="repeat"):
        rename_columns(df, {"a": "D"})


@pytest.mark.parametrize(
    "make",
    [
        lambda: Number(39),
        lambda: Number(3, 4),
        lambda: Text(0),
        lambda: Text(4001),
        lambda: LoadSpec.fact("t"),
        lambda: LoadSpec.fact("../t", "a"),
        lambda: LoadSpec.fact("Date_Dimension", "a"),
        lambda: LoadSpec.fact("t", ColumnSpec("a", "a\n")),
    ],
)
def test_invalid_specs_are_rejected(make):
    with pytest.raises(InvalidSpec):
        make()


def test_calendar_attributes_match_python_in_time_zone_with_skipped_day(spark):
    days = [date(2011, 12, 1) + timedelta(days=offset) for offset in range(400)]
    with setting(spark, "spark.sql.session.timeZone", "Pacific/Apia"):
        actual = (
            make_single_column_df(spark, "date", days)
            .select(*calendar_columns(F.col("v")))
            .collect()
        )
    assert [tuple(row) for row in actual] == [
        (
            f"{day:%d/%m/%Y}",
            f"{day:%a}".upper(),
            f"{day:%m}",
            f"{day:%B}".upper().ljust(9),
            f"{day:%b}".upper(),
            f"{day:%Y}",
            str(day.isoweekday() % 7 + 1),
        )
        for day in days
    ]


def test_null_date_yields_null_calendar_attributes(spark):
    date_df = spark.range(2).select(
        F.when(F.col("id") == 1, F.current_date()).alias("v")
    )
    assert set(date_df.select(*calendar_columns(F.col("v"))).first()) == {None}


def test_full_date_round_trips_at_calendar_boundaries(spark):
    days = [date.min, date(1582, 10, 10), date(2024, 2, 29), date.max]
    parsed = parse_full_date(full_date_arabic(F.col("v"))).alias("v")
    assert (
        values(make_single_column_df(spark, "date", days).select(parsed), "v") == days
    )


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    df = table(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(second(-3600), second(3600.000001))],
    )
    start, end = F.col("a"), F.col("b")
    elapsed = df.select(
        seconds_between(start, end), to_micros(end) - to_micros(start)
    ).first()
    assert tuple(elapsed) == (7200, 7_200_000_001)
