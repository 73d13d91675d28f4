"""Edge cases for all transforms: nulls, duplicates, long texts, empty input, column collisions."""

import pytest
from pyspark.sql.functions import lit

from reelmart.llm.decontamination import cut_contaminated_spans, with_contamination
from reelmart.llm.fingerprints import with_tree_diff, with_merkle_tree
from reelmart.llm.language import fit_language_classifier, with_language
from reelmart.llm.licenses import with_licenses
from reelmart.llm.mixing import assign_cyclic_weights, plan_mix
from reelmart.llm.quality import fit_quality_model, with_quality_score
from reelmart.llm.secrets import open_ledger, redact_secrets, with_secrets
from reelmart.llm.simhash import find_near_duplicate_groups, with_simhash
from reelmart.llm.toxicity import fit_toxicity_model, with_toxicity_score
from tests.llm.support import documents, make_labels_df, generate_text
from tests.support import assert_same_rows, make_df, collect_rows

ROWS = [(0, generate_text(0))] * 2 + [
    (1, None),
    (2, ""),
    (None, None, None, None),
    (3, generate_text(1, 50_000)),
]
INTERNAL_COLUMN_NAMES = """
    label key draw rank row size share runs more_runs values original outcome new_text features
    score log_ratio lang_pred fingerprint tree likeness licenses spans n_hit blob_id secrets _lane
""".split()


def make_training_labels(docs):
    return make_labels_df(docs.sparkSession, [1, 0, None, 0])


def items(docs):
    return make_df(
        docs.sparkSession, [(1, "not in any text")], "item_id long, text string"
    )


# Each transform, paired with the names in INTERNAL_COLUMN_NAMES that it uses as output columns.
ROW_WISE_TRANSFORMS = {
    "toxicity": (
        lambda df: with_toxicity_score(
            df, fit_toxicity_model(df, make_training_labels(df))
        ),
        "score log_ratio",
    ),
    "quality": (
        lambda df: with_quality_score(
            df, fit_quality_model(df, make_training_labels(df))
        ),
        "score",
    ),
    "language": (
        lambda df: with_language(df, fit_language_classifier(df)),
        "score lang_pred",
    ),
    "simhash": (with_simhash, "fingerprint"),
    "trees": (
        lambda df: with_tree_diff(with_merkle_tree(df), "tree", "tree"),
        "fingerprint tree likeness",
    ),
    "licenses": (with_licenses, "licenses"),
    "contamination": (lambda df: with_contamination(df, items(df)), "spans n_hit"),
    "cut_spans": (lambda df: cut_contaminated_spans(df, items(df)), ""),
    "secrets": (
        lambda df: with_secrets(df, open_ledger(df.sparkSession)),
        "blob_id secrets",
    ),
    "redaction": (lambda df: redact_secrets(df, open_ledger(df.sparkSession)), ""),
}


def make_docs_with_conflicting_columns(spark, rows):
    return documents(spark, rows).withColumns(
        {name: lit("mine") for name in INTERNAL_COLUMN_NAMES}
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", ROW_WISE_TRANSFORMS)
def test_outputs_are_non_null_and_passthrough_columns_are_preserved(spark, name, rows):
    transform, output_columns = ROW_WISE_TRANSFORMS[name]
    docs = make_docs_with_conflicting_columns(spark, rows)
    passthrough_df = docs.drop(*output_columns.split())
    result = transform(docs).toArrow()
    assert len(set(result.column_names)) == len(result.column_names)
    actual = [
        tuple(row.values()) for row in result.select(passthrough_df.columns).to_pylist()
    ]
    assert_same_rows(actual, collect_rows(passthrough_df))
    for column in result.drop_columns(passthrough_df.columns).columns:
        assert column.null_count == 0 and "mine" not in column.to_pylist()


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_near_duplicate_groups_and_mixes_include_every_document(spark, rows):
    docs = make_docs_with_conflicting_columns(spark, rows)
    groups = find_near_duplicate_groups(docs).select("doc_id", "component_id")
    expected = [(0, 0), (0, 0), (1, 1), (2, 1), (None, 1), (3, 3)] if rows else []
    assert_same_rows(collect_rows(groups), expected)
    mix = plan_mix(docs, assign_cyclic_weights(docs, [1]))
    word_counts = [(len((text or "").split()),) for _, text, *_ in rows]
    assert_same_rows(collect_rows(mix.documents.select("size")), word_counts)
    packed_words = [
        word
        for (text,) in collect_rows(mix.blocks(docs).select("text"))
        for word in text.split()
    ]
    assert sorted(packed_words) == sorted(
        word for _, text, *_ in rows for word in (text or "").split()
    )
