"""Tests that loads reject values that do not fit a text column, regardless of source type."""

import pytest

from spanhouse import (
    ColumnSpec,
    FixedText,
    LayoutMismatch,
    LoadSpec,
    NationalText,
    Text,
    ValuesDoNotFit,
    load,
)
from spanhouse.plans.forms import parse_column_type
from tests.helpers import table, values


def load_values(spark, warehouse, source_type, source_values, target_type):
    df = table(spark, f"v {source_type}", [(value,) for value in source_values])
    return load(
        df,
        warehouse,
        LoadSpec.fact("f", ColumnSpec("v", type=target_type), sorted_keys=True),
    )


@pytest.mark.parametrize(
    ("kind", "fitting", "unfit", "target"),
    [
        ("double", 0.5, [1e30, float("nan"), float("inf"), float("-inf")], Text()),
        ("string", "ab", ["abcdef", "éa"], parse_column_type("CHAR", "2")),
        ("string", "ไท", ["abc", "a😀"], parse_column_type("NVARCHAR2", "2")),
        ("binary", b"ab", [b"abc"], parse_column_type("RAW", "2")),
    ],
)
def test_load_fails_when_values_do_not_fit(
    spark, warehouse, kind, fitting, unfit, target
):
    with pytest.raises(ValuesDoNotFit) as exc_info:
        load_values(spark, warehouse, kind, [None, fitting, *unfit], target)
    assert exc_info.value.by_column == {"v": len(unfit)}
    assert warehouse.tables() == []


def test_fixed_text_pads_to_byte_length_and_is_a_distinct_type(spark, warehouse):
    load_values(spark, warehouse, "string", ["", "a", "é", "😀"], FixedText(4))
    assert values(warehouse.read("f").orderBy("srg_key"), "v") == [
        None,
        "a   ",
        "é  ",
        "😀",
    ]
    assert (
        load_values(spark, warehouse, "string", ["a ", "é"], FixedText(4)).rows_added
        == 0
    )
    for other_type in (Text(4), NationalText(4)):
        with pytest.raises(LayoutMismatch, match=r"char\(4\)"):
            load_values(spark, warehouse, "string", ["a"], other_type)
