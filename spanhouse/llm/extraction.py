"""Extract the main text of web pages with a conditional random field over their leaf blocks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanhouse.llm.block_features import extract_page_features
from spanhouse.llm.corpus import repartition_if_small, text_or_empty
from spanhouse.llm.crf import ChainCrf, fit_crf
from spanhouse.llm.html_blocks import parse
from spanhouse.llm.tasks import (
    Batches,
    Columns,
    rebatch_by_bytes,
    rows_to_columns,
    map_batches,
    batches_to_rows,
)


def fit_extractor(labelled_pages: DataFrame, max_pages: int = 1000) -> ChainCrf:
    """Train a CRF on a hash-based sample of up to ``max_pages`` (``html``, ``main_text``) rows.

    A block is labelled as main text if it matches a line of ``main_text``. Features come from fixed
    vocabularies, so the model has a few hundred weights. With no training data, it extracts no text.
    """
    columns = (
        F.make_valid_utf8(text_or_empty(labelled_pages, name)).alias(name)
        for name in ("html", "main_text")
    )
    sample_df = (
        labelled_pages.select(*columns)
        .orderBy(F.xxhash64("html", "main_text"))
        .limit(max_pages)
    )
    examples_df = map_batches(
        sample_df,
        _build_examples,
        "features array<array<string>>, labels array<boolean>",
    )
    return fit_crf(list(batches_to_rows(examples_df.toArrow().to_batches())))


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Return each row's ``page_id`` and ``url`` with the main ``text`` extracted from its ``html``.

    Each page is parsed in full and independently, so duplicate rows are preserved. The text is
    empty if the HTML is null or has no main text.
    """
    html = F.make_valid_utf8(text_or_empty(pages, "html")).alias("text")
    input_df = repartition_if_small(pages.select(pages["page_id"], pages["url"], html))
    return map_batches(
        input_df, partial(_extract_batches, model=model), input_df.schema.simpleString()
    )


def main_text(html: str, model: ChainCrf) -> str:
    """Return the blocks that the model labels as main text, one per line."""
    page = parse(html)
    return "\n".join(
        block.text
        for block in compress(page.blocks, model.decode(extract_page_features(page)))
    )


def _build_examples(batches: Batches) -> Iterator[Columns]:
    return rows_to_columns(_build_example(*row) for row in batches_to_rows(batches))


def _build_example(html: str, text: str) -> tuple[list[tuple[str, ...]], list[bool]]:
    page, lines = parse(html), set(text.split("\n"))
    return extract_page_features(page), [block.text in lines for block in page.blocks]


def _extract_batches(batches: Batches, model: ChainCrf) -> Iterator[Columns]:
    for batch in rebatch_by_bytes(batches):
        yield *batch.columns[:-1], [
            main_text(html, model) for html in batch["text"].to_pylist()
        ]
