"""Search, sort and paginate a table, as in a data grid."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from spanhouse.errors import SpanhouseError
from spanhouse.functions.comparison import sorts_after
from spanhouse.functions.conversion import display_text
from spanhouse.layout import column, find_field, is_exact_number, is_time
from spanhouse.operators.keys import number_rows
from spanhouse.operators.skew import min_slice_rows

ROW_NO = "row_no"
PAGE_SIZE = 10

# Pages that end within this many rows are computed with a per-partition top-k.
MAX_TOP_ROWS = 200

_ROWS_PER_SAMPLED_ROW = 20
_MARGIN_STDDEVS = 4


@dataclass(frozen=True)
class SortKey:
    """A column to sort by. Nulls sort as the smallest value, and strings sort by code point."""

    name: str
    descending: bool = False

    def order(self) -> Column:
        value = column(self.name)
        return value.desc_nulls_last() if self.descending else value.asc_nulls_first()


def descending(name: str) -> SortKey:
    return SortKey(name, descending=True)


def search_rows(
    rows: DataFrame,
    text: str,
    columns: Sequence[str] | None = None,
    phrases: bool = False,
) -> DataFrame:
    """Return rows where every word in ``text`` is a case-insensitive substring of some column.

    Words match literally and never span columns. Numbers and times match on their display text.
    With ``phrases``, a double-quoted phrase is a single search term, including its spaces.
    """
    fields = [find_field(rows.schema, name) for name in columns or rows.columns]
    return rows.filter(_search_predicate(text, fields, phrases))


def run_searches(
    rows: DataFrame, queries: Sequence[str], phrases: bool = True
) -> DataFrame:
    """Run all queries in one scan, returning a row per match with a 1-based ``search_no`` first."""
    hits = (
        F.when(_search_predicate(text, rows.schema, phrases), n)
        for n, text in enumerate(queries, 1)
    )
    search_numbers = F.array_compact(F.array(*hits)).cast("array<int>")
    return rows.select(F.explode(search_numbers).alias("search_no"), "*")


def sort_rows(rows: DataFrame, keys: Sequence[SortKey | str] = ()) -> DataFrame:
    """Prepend each row's sort position as ``row_no``, ordering by the first column by default."""
    return number_rows(rows, ROW_NO, _sort_exprs(keys or rows.columns[:1])).rows


def page_rows(
    rows: DataFrame,
    keys: Sequence[SortKey | str] = (),
    page: int = 1,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of sorted rows with their ``row_no``. Page numbers start at 1.

    The remaining columns break ties, so pages never repeat or skip a row. To avoid a full sort of
    a large table, early pages use a top-k and later pages sort only a narrow key range.
    """
    if page < 1 or size < 1:
        raise SpanhouseError("the page number and the page size start at 1")
    sort_keys = [_to_sort_key(key) for key in keys or rows.columns[:1]]
    key_names = {find_field(rows.schema, key.name).name for key in sort_keys}
    order_by = _sort_exprs(
        [*sort_keys, *(name for name in rows.columns if name not in key_names)]
    )
    first, last = (page - 1) * size + 1, page * size
    if last <= MAX_TOP_ROWS:
        candidates = rows.orderBy(*order_by).limit(last)
        offset = 0
    else:
        candidates, offset = _filter_to_page_range(rows, sort_keys, first, last)
    numbered = number_rows(candidates, ROW_NO, order_by, after=offset)
    return numbered.rows.filter(F.col(ROW_NO).between(first, last))


def page_count(row_count: int, size: int = PAGE_SIZE) -> int:
    return -(-row_count // size)


def browse(
    rows: DataFrame,
    search: str = "",
    keys: Sequence[SortKey | str] = (),
    page: int = 1,
    size: int = PAGE_SIZE,
    phrases: bool = False,
) -> DataFrame:
    """Return one page of search results with ``matched_rows`` and ``total_rows`` counts."""
    matches = search_rows(rows, search, phrases=phrases)
    counts = {"matched_rows": matches.count(), "total_rows": rows.count()}
    page_df = page_rows(matches, keys, page, size)
    return page_df.withColumns(
        {name: F.lit(count).cast("long") for name, count in counts.items()}
    )


def _to_sort_key(key: SortKey | str) -> SortKey:
    return SortKey(key) if isinstance(key, str) else key


def _sort_exprs(keys: Sequence[SortKey | str]) -> list[Column]:
    return [_to_sort_key(key).order() for key in keys]


def _filter_to_page_range(
    rows: DataFrame, keys: Sequence[SortKey], first: int, last: int
) -> tuple[DataFrame, int]:
    """Return the rows in a key range covering positions ``first`` to ``last``, and its row offset.

    The bounds are estimated from a sample, with a safety margin on each side, then verified by
    counting the rows outside them. Falls back to all rows if the range does not cover the page.
    """
    row_count = rows.count()
    sample_size = min_slice_rows(rows.sparkSession)
    if row_count <= _ROWS_PER_SAMPLED_ROW * sample_size:
        return rows, 0
    fraction = sample_size / row_count
    columns = [column(key.name) for key in keys]
    sample = sort_rows(rows.select(*columns).sample(fraction, seed=0), keys)
    margin = _MARGIN_STDDEVS * math.sqrt(sample_size)

    def is_outside_bound(position: float, later: bool) -> Column:
        pivot_df = sample.filter(F.col(ROW_NO) == int(position)).select(
            *map(display_text, columns)
        )
        pivot = pivot_df.first()
        return (
            F.lit(False)
            if pivot is None
            else _compare_to_pivot(rows.schema, keys, pivot, later)
        )

    is_before = is_outside_bound(first * fraction - margin, later=False)
    is_after = is_outside_bound(last * fraction + margin, later=True)
    num_before, num_after = rows.agg(
        F.count_if(is_before), F.count_if(is_after)
    ).first()
    if num_before < first and min(last, row_count) <= row_count - num_after:
        return rows.filter(~is_before & ~is_after), num_before
    return rows, 0


def _compare_to_pivot(
    schema: StructType,
    keys: Sequence[SortKey],
    pivot: Sequence[str | None],
    later: bool,
) -> Column:
    """Test if a row sorts strictly after (``later``) or before the string-encoded ``pivot``."""
    pairs = []
    for key, text in zip(keys, pivot):
        value = column(key.name)
        bound = F.lit(text).cast(find_field(schema, key.name).dataType)
        pairs.append((bound, value) if key.descending == later else (value, bound))
    return sorts_after(pairs)


def _search_predicate(
    text: str, fields: Sequence[StructField], phrases: bool
) -> Column:
    parts = re.split(r'"([^"]*)"', text) if phrases else [text]
    words = [*" ".join(parts[::2]).split(), *filter(None, parts[1::2])]
    # Evaluate text-only terms first so most rows short-circuit before formatting any numbers.
    predicates = (
        _any_column_contains(word, fields)
        for word in sorted(words, key=_could_match_number_or_time)
    )
    return reduce(and_, predicates, F.lit(True))


def _could_match_number_or_time(word: str) -> bool:
    return re.fullmatch(r"[-0-9.: ]+", word) is not None


def _any_column_contains(word: str, fields: Sequence[StructField]) -> Column:
    predicates = []
    for field in fields:
        formatted = display_text(column(field.name))
        if not (is_exact_number(field.dataType) or is_time(field.dataType)):
            predicates.append(
                _fold_case(formatted, word).contains(_fold_case(F.lit(word), word))
            )
        elif _could_match_number_or_time(word):
            predicates.append(formatted.contains(word))
    return reduce(or_, predicates, F.lit(False))


def _fold_case(text: Column, word: str) -> Column:
    """Lowercase ``text``, normalizing the two Greek sigma forms if ``word`` contains either."""
    lower = F.lower(text)
    return F.translate(lower, "ς", "σ") if "σ" in word.casefold() else lower
