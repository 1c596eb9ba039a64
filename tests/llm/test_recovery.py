"""Verify that corpus query results are unchanged when shuffle output is lost mid-run, as with executor failure."""

import pytest

from servicebay.llm import queries
from tests.support import assert_same_rows, losing_shuffle_output


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.token_file_documents]
)
def test_query_recovers_from_lost_shuffle_output(
    spark, cluster_like, medium_dir, query
):
    with losing_shuffle_output(spark, after_seconds=(0.4, 0.8, 1.2)):
        recovered_rows = query(spark, medium_dir).collect()
    assert_same_rows(recovered_rows, query(spark, medium_dir).collect())
