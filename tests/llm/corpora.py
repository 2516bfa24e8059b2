"""Synthetic texts and DataFrames for the corpus tests."""

import random

_SYLLABLES = "ba ke li mo nu ra se ti vo za".split()


def generate_words(seed, count):
    """Generate deterministic synthetic words from a vocabulary of about 11,000."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed, count=40):
    return " ".join(generate_words(seed, count))


def make_documents_df(spark, texts):
    """Build a documents DataFrame from (id, text) pairs or from plain texts, which get ids starting at 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_text_columns(df, *names):
    """Add string columns whose names may collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'other' AS `{name}`" for name in names))


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
