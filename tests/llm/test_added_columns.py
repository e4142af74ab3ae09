"""Test that column-adding operators overwrite same-named columns and handle empty input."""

from functools import partial

import pytest
from pyspark.sql.functions import lit

from lumatile.llm import bpe, queries
from lumatile.llm.fertility import measure_texts
from lumatile.llm.secret_scan import find_secrets
from lumatile.llm.substrings import remove_repeats
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_words
from tests.support.compare import assert_same_rows

OPERATORS = {
    "remove_repeats": remove_repeats,
    "round_trip": partial(bpe.round_trip, vocabulary=queries.BYTE_VOCABULARY),
    "find_secrets": find_secrets,
    "measure_texts": measure_texts,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_overwrites_existing_output_columns_and_handles_empty_input(spark, name):
    docs = documents(spark, [*EDGE_CASE_TEXTS, generate_words(100_000, 1)])
    operator = OPERATORS[name]
    expected = operator(docs)
    added_cols = [column for column in expected.columns if column not in docs.columns]
    actual = operator(docs.withColumns(dict.fromkeys(added_cols, lit("old"))))
    assert_same_rows(actual.select(expected.columns), expected, key=["doc_id"])
    assert operator(documents(spark, [])).isEmpty()
