"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import table

# Column names the operators use internally, added to every input to catch name collisions.
CONFLICTING_COLUMNS = (
    "text_key kept row record copies size count spans score shard bucket fingerprint node term"
    " twins route verdict doc some"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "xx"
    source: str | None = "web"


def make_corpus(
    spark: SparkSession, docs: Iterable[Doc], num_partitions: int = 3
) -> DataFrame:
    df = table(spark, "doc_id long, text string, lang string, source string", docs)
    return df.repartition(num_partitions).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def collect_docs(df: DataFrame) -> list[Doc]:
    """Collect the documents of a filtered corpus, asserting that extra columns are unchanged."""
    assert df.columns == [*Doc._fields, *CONFLICTING_COLUMNS]
    rows = df.collect()
    assert all(set(row[4:]) == {"extra"} for row in rows)
    return [Doc(*row[:4]) for row in rows]


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "aeiklmnost"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_edge_case_docs(seed: int = 0) -> list[Doc]:
    """Generate exact and near duplicates, shared passages, nulls, blanks, repeats and a long text."""
    rng = random.Random(seed)
    passage = generate_text(rng, 60)
    texts = [generate_text(rng, rng.randint(1, 200)) for _ in range(40)]
    texts += [
        f"{generate_text(rng, 30)} {passage}\n{generate_text(rng, 5)}" for _ in range(8)
    ]
    texts += [texts[0]] * 25 + [
        texts[1].upper(),
        texts[2] + " more",
        texts[3].replace(" ", "\t "),
    ]
    texts += [
        None,
        None,
        "",
        " \n\t",
        "x",
        "É é 日本語 語 😀 a\0b",
        "la " * 700,
        "w" * 100,
    ]
    texts += [
        f"{generate_text(rng, 30_000)} {passage} {generate_text(rng, 100)} {passage}",
        "w" * 101,
    ]
    doc_ids = rng.sample(range(-20, 500), len(texts))
    docs = [
        Doc(doc_id, text, "xx", rng.choice(("a", "a", "B", "é", None)))
        for doc_id, text in zip(doc_ids, texts)
    ]
    return [
        *docs,
        docs[5],
        docs[5],
        docs[6]._replace(text=generate_text(rng, 40)),
        Doc(None, texts[7], None, None),
        Doc(None, generate_text(rng, 50), None, None),
        Doc(2**62, texts[8]),
    ]
