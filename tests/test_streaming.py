"""The incremental split agrees with the batch split as months land one after another."""

from __future__ import annotations

from farebox.operators.contract import split_counts
from farebox.sources import landing, tables
from farebox.streaming.deliveries import reconcile_stream, start_contract_split
from trip_rows import YELLOW_SCHEMA, trip, trips


def test_stream_picks_up_each_new_month_once(spark, scratch_dir):
    root = f"{scratch_dir}/landed"
    acc, rej, chk = f"{scratch_dir}/accepted", f"{scratch_dir}/rejected", f"{scratch_dir}/checkpoint"
    src = trips(spark, [trip(month=1), trip(month=1, trip_distance=None), trip(month=2), trip(month=2, fare_amount=-1.0), trip(month=2)])

    landing.land_month(spark, src, root, "yellow", 2024, 1)
    start_contract_split(spark, f"{root}/yellow", YELLOW_SCHEMA, acc, rej, chk).awaitTermination()
    landing.land_month(spark, src, root, "yellow", 2024, 2)
    start_contract_split(spark, f"{root}/yellow", YELLOW_SCHEMA, acc, rej, chk).awaitTermination()
    # A third run with nothing new adds nothing.
    start_contract_split(spark, f"{root}/yellow", YELLOW_SCHEMA, acc, rej, chk).awaitTermination()

    landed = tables.scan_partitioned(spark, f"{root}/yellow")
    got = sorted(tuple(r) for r in reconcile_stream(spark, landed, acc, rej).collect())
    want = sorted(tuple(r) for r in split_counts(landed, ["year", "month"]).collect())
    assert got == want == [(2024, 1, 2, 1, 1, 0), (2024, 2, 3, 2, 1, 0)]


def test_replayed_batch_is_written_once(spark, scratch_dir):
    from farebox.streaming.deliveries import split_batch, split_totals

    acc, rej = f"{scratch_dir}/accepted", f"{scratch_dir}/rejected"
    batch = trips(spark, [trip(), trip(fare_amount=-1.0)])
    split_batch(batch, 0, acc, rej)
    split_batch(trips(spark, [trip(month=2)]), 1, acc, rej)
    split_batch(batch, 0, acc, rej)  # the same batch again, as after a failure
    got = sorted(tuple(r) for r in split_totals(spark, acc, rej).collect())
    assert got == [(2024, 1, 1, 1), (2024, 2, 1, 0)]
