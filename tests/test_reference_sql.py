"""Every job agrees with its reference SQL, run by DuckDB over the same stored tables."""

from __future__ import annotations

import pytest

from farebox.operators import contract_sql, feed_sql
from farebox.plans import jobs
from farebox.testing import diff

# (job, reference SQL, whether keys enter the result). Keyed results depend on the
# order among trips tied on pickup time and both zones, which is open; they are only
# compared where the data has no such ties.
CASES = [
    (jobs.accept_trips, contract_sql.ACCEPT_TRIPS_SQL, False),
    (jobs.quarantine_trips, contract_sql.QUARANTINE_TRIPS_SQL, False),
    (jobs.rejection_reason_counts, contract_sql.REJECTION_REASON_COUNTS_SQL, False),
    (jobs.distinct_rejection_reasons, contract_sql.DISTINCT_REJECTION_REASONS_SQL, False),
    (jobs.monthly_reconciliation, contract_sql.MONTHLY_RECONCILIATION_SQL, False),
    (jobs.incremental_reconciliation, contract_sql.INCREMENTAL_RECONCILIATION_SQL, False),
    (jobs.delivery_lateness, feed_sql.DELIVERY_LATENESS_SQL, False),
    (jobs.duplicate_rows, feed_sql.DUPLICATE_ROWS_SQL, False),
    (jobs.live_zone_balance, feed_sql.ZONE_BALANCE_SQL, False),
]


@pytest.mark.parametrize("job, sql, keyed", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, job, sql, keyed):
    assert diff(job(spark, sf_small), sql, sf_small) is None


ODD_CASES = [c for c in CASES if not c[2]]


@pytest.mark.parametrize("job, sql, keyed", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql, keyed):
    """Nulls, repeated rows and repeated lookup ids change nothing in the agreement."""
    assert diff(job(spark, odd_dir), sql, odd_dir) is None
