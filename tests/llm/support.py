"""Helpers for building small test corpora. All words, languages and toxic terms are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka ke ki ko ta te ti to na ne".split(),
    "bb": "sch ung ber lich ü ä heit ver zu".split(),
    "cc": "да не по ст ра ло ми ве".split(),
}


def generate_text(seed: int, num_words: int = 80, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    separators = [" "] * 20 + [", ", ". "] * 2 + [".\n"]
    return "".join(word + rng.choice(separators) for word in words)


def documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Build a documents DataFrame from texts or (doc_id, text[, lang[, source]]) tuples."""

    def make_row(doc_id, text, lang="aa", source="web"):
        return doc_id, text, lang, source, None if text is None else len(text)

    rows_with_ids = (
        row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
    )
    return make_df(spark, [make_row(*row) for row in rows_with_ids], DOCUMENT_SCHEMA)


def make_labels_df(spark: SparkSession, labels: Iterable) -> DataFrame:
    return make_df(spark, enumerate(labels), "doc_id long, label int")


def collect_by_id(df: DataFrame, column: str) -> dict:
    table = df.select("doc_id", column).toArrow()
    return dict(zip(*(values.to_pylist() for values in table.columns)))
