"""Check that results stay correct when shuffle output is lost mid-run, as happens on executor failure."""

import pytest

from servicebay.queries import changes, changes_sql, customers, customers_sql
from tests.support import assert_matches_sql, losing_shuffle_output


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            customers.customer_listing, customers_sql.CUSTOMER_LISTING, id="ranking"
        ),
        pytest.param(
            changes.refresh_customer_features,
            changes_sql.REFRESH_CUSTOMER_FEATURES,
            id="refresh",
        ),
    ],
)
def test_query_recovers_from_lost_shuffle_output(
    spark, cluster_like, awkward_dir, query, sql
):
    with losing_shuffle_output(spark, after_seconds=(1, 2, 3)):
        assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)
