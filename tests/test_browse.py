"""Tests for search, sorting and pagination."""

from decimal import Decimal

import pytest

from spanhouse.operators import browse
from spanhouse.operators.browse import descending, page_rows, run_searches, search_rows
from spanhouse.operators.skew import MIN_SLICE_ROWS
from tests.helpers import bag, second, setting, table, values

ROWS = [
    (1, "Café\nrail", None, Decimal("7.50"), second(0)),
    (2, "cafe", "50%_.*", None, None),
    (3, "ab", "cd", Decimal("-3"), None),
    (4, "ΟΔΟΣΑ", None, None, None),
]


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("", [1, 2, 3, 4]),
        ("RAIL  CAFÉ", [1]),
        ("cafe", [2]),
        ("02:30:00 7.50", [1]),
        ("-3.00 ab cd", [3]),
        ("bc", []),
        ("%_.*", [2]),
        ("null", []),
        ("ΟΔΟΣ", [4]),
    ],
)
def test_each_search_term_must_match_within_one_column(spark, text, found):
    df = table(
        spark, "id int, a string, `b c` string, n decimal(5,2), t timestamp_ntz", ROWS
    )
    assert sorted(values(search_rows(df, text), "id")) == found


def test_quoted_terms_match_as_phrase_only_when_enabled(spark):
    df = table(
        spark, "id int, a string, `b c` string, n decimal(5,2), t timestamp_ntz", ROWS
    )
    searches = [
        '"10 02:30" RAIL',
        '"ab cd"',
        '"café rail"',
        '"AB"cd',
        '"" "cafe"',
        '"cafe',
    ]
    assert bag(run_searches(df, searches).select("search_no", "id")) == bag(
        [(1, 1), (4, 3), (5, 2)]
    )
    assert values(search_rows(df, '"cafe"', phrases=True), "id") == [2]
    assert search_rows(df, '"cafe"').isEmpty()


def test_shallow_and_deep_pagination_are_consistent(spark, monkeypatch):
    monkeypatch.setattr(browse, "MAX_TOP_ROWS", 4)
    df = table(
        spark, "id int, n int", [(9 - i, [None, 1, 2][i % 3]) for i in range(10)]
    )
    pages = [page_rows(df, [descending("n")], page, size=4) for page in (1, 2, 3, 4)]
    ids_by_page = [values(page_df.orderBy("row_no"), "id") for page_df in pages]
    assert ids_by_page == [[1, 4, 7, 2], [5, 8, 0, 3], [6, 9], []]


@pytest.mark.parametrize("page", [101, 1000, 2000, 2001])
def test_deep_pagination_avoids_full_sort_of_large_table(spark, monkeypatch, page):
    records = [
        (i, [None, "é", "a"][i % 3], i * 7919 % 1009 or None) for i in range(19_995)
    ]
    records.sort(key=lambda row: (row[1] or "", -(row[2] or 0), row[0]))
    df = table(spark, "id int, name string, n int", sorted(records))
    original_number_rows = browse.number_rows
    sorted_row_counts = []

    def spy_number_rows(range_df, *args, **kwargs):
        sorted_row_counts.append(range_df.count())
        return original_number_rows(range_df, *args, **kwargs)

    monkeypatch.setattr(browse, "number_rows", spy_number_rows)
    with setting(spark, MIN_SLICE_ROWS, "900"):
        actual_rows = (
            page_rows(df, ["name", descending("n")], page).orderBy("row_no").collect()
        )
    numbered_rows = [(row_no, *row) for row_no, row in enumerate(records, start=1)]
    assert [tuple(row) for row in actual_rows] == numbered_rows[
        (page - 1) * 10 : page * 10
    ]
    assert max(sorted_row_counts) < len(records) / 3
