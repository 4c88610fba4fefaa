"""The live balance per zone and hour, with late trips, restarts and replayed batches."""

from __future__ import annotations

from datetime import datetime

from farebox.sources import landing
from farebox.streaming.deliveries import append_batch
from farebox.streaming.zone_balance import start_zone_balance, zone_balance, zone_movements
from trip_rows import YELLOW_SCHEMA, trip, trips


def _rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_late_trips_correct_old_hours_after_a_restart(spark, scratch_dir):
    root, moved, chk = f"{scratch_dir}/landed", f"{scratch_dir}/moved", f"{scratch_dir}/checkpoint"
    over_the_hour = {
        "tpep_pickup_datetime": datetime(2024, 1, 1, 10, 59, 59),
        "tpep_dropoff_datetime": datetime(2024, 1, 1, 11, 5, 0),
    }
    first = [trip(), trip(), trip(fare_amount=-1.0)]  # sent twice, and one that the contract rejects
    late = [trip(month=2, **over_the_hour), trip(month=2, PULocationID=999, DOLocationID=161)]
    src = trips(spark, first + late)
    ten, eleven = datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 11)

    def follow() -> list[tuple]:
        start_zone_balance(spark, f"{root}/yellow", YELLOW_SCHEMA, moved, chk).awaitTermination()
        return _rows(zone_balance(spark, moved))

    landing.land_month(spark, src, root, "yellow", 2024, 1)
    assert follow() == [(161, ten, 2, 0, -2), (236, ten, 0, 2, 2)]
    landing.land_month(spark, src, root, "yellow", 2024, 2)
    want = [(161, ten, 3, 1, -2), (236, ten, 0, 2, 2), (236, eleven, 0, 1, 1), (999, ten, 1, 0, -1)]
    assert follow() == want
    assert follow() == want  # nothing new arrived


def test_replayed_batch_counts_once(spark, scratch_dir):
    path = f"{scratch_dir}/moved"
    batch = zone_movements(trips(spark, [trip()]))
    append_batch(batch, 0, path)
    append_batch(zone_movements(trips(spark, [trip()])), 1, path)
    append_batch(batch, 0, path)
    assert [row.pickups + row.dropoffs for row in zone_balance(spark, path).collect()] == [2, 2]
