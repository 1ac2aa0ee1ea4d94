"""Helpers for building small synthetic test corpora."""

import random
import re
from collections import Counter

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "word",
    "  Two\tWORDS  ",
    "no break here and\x1cthere \x85 too",
    "ÀÉÎ straße İstanbul 東京 🙂🙂 é \x00 nul.",
    "it's 12.5% <|endoftext|> </s> ▁ ▁▁a  \n\n  b ",
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_sentence(seed, n_words, vocabulary=5000):
    """Generate a sentence of random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words)) + "."


def add_edge_case_rows(rows):
    """Add edge-case texts, a duplicate row, a duplicate id with different text, and rows with null ids."""
    edge_cases = [(9000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        *edge_cases,
        rows[0],
        (rows[1][0], random_sentence("same id", 25)),
        (None, rows[2][1]),
        (None, None),
    ]


def make_docs_df(spark, rows, clashing=()):
    """Create a three-partition documents DataFrame, adding the ``clashing`` columns to test name collisions."""
    schema = ", ".join([DOCS_SCHEMA, *(f"`{name}` string" for name in clashing)])
    return make_df(
        spark, schema, [(*row, *["extra"] * len(clashing)) for row in rows]
    ).repartition(3)


def count_rows(rows, *columns):
    """Count occurrences of each row in an iterable, or in the given columns of a DataFrame."""
    rows = rows.select(*columns).collect() if columns else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def uses_python_worker(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|MapInArrow|InPandas", plan))
