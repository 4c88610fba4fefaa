"""Lasting keys for trips, given once and kept whatever arrives later.

A delivery's trips are stored with their keys and a fingerprint of all their columns. When the
delivery arrives again, equal trips are paired copy for copy with those stored before and keep
their keys. All others get numbers never used before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.casting import to_int
from farebox.operators.contract import PICKUP_TS, accept_trips
from farebox.operators.curate import KEY_ORDER
from farebox.operators.keys import sequence_numbers
from farebox.sources import fs
from farebox.sources.versions import complete_versions, save_version
from farebox.workspace import Workspace

KEYED_COLUMNS = ["trip_key", "year", "month", *KEY_ORDER]
PRINT = ["print_a", "print_b"]


def fingerprint(df: DataFrame) -> list[Column]:
    """128 bits over all columns by name; NULL equals NULL only, and the columns' order plays no part."""
    names = sorted(df.columns, key=str.lower)
    missing = F.concat(*(F.when(F.col(f"`{n}`").isNull(), "0").otherwise("1") for n in names))
    return [F.xxhash64(F.lit(seed), missing, *(F.col(f"`{n}`") for n in names)).alias(own) for seed, own in enumerate(PRINT)]


def _numbered_copies(trips: DataFrame, work: Workspace) -> DataFrame:
    """``trips`` with ``copy``, 0, 1, ... among equal fingerprints, however many copies there are."""
    numbered = sequence_numbers(trips, PRINT, "place", work)
    first = numbered.groupBy(*PRINT).agg(F.min("place").alias("first"))
    return numbered.join(first, PRINT).withColumn("copy", F.col("place") - F.col("first")).drop("place", "first")


@dataclass(frozen=True)
class TripRegistry:
    """The keys of all deliveries taken so far, stored under ``root``."""

    spark: SparkSession
    root: str

    def _deliveries(self) -> list[str]:
        return fs.children(self.spark, self.root) if fs.exists(self.spark, self.root) else []

    def take(self, delivery: DataFrame, year: int, month: int) -> None:
        """Give keys to the accepted trips of one month's raw rows, or check them against those it had.

        New trips are numbered on from the highest key ever given, in the order of pickup time,
        pickup zone and dropoff zone. A stopped call gives no key and can be repeated.
        """
        folder = f"{self.root}/delivery={year:04d}-{month:02d}"
        given = [version.notes["last_key"] for own in self._deliveries() for version in complete_versions(self.spark, own)]
        accepted = accept_trips(delivery)
        trips = accepted.select(
            F.col(PICKUP_TS).cast("timestamp_ntz").alias("pickup_at"),
            to_int(accepted, "PULocationID").alias("pickup_location_id"),
            to_int(accepted, "DOLocationID").alias("dropoff_location_id"),
            *fingerprint(accepted),
        )
        with Workspace(self.spark, "registry") as work:
            before = complete_versions(self.spark, folder)
            kept = None
            if before:
                known = self.spark.read.parquet(before[-1].path).select("trip_key", *PRINT)
                paired = _numbered_copies(trips, work).join(_numbered_copies(known, work), [*PRINT, "copy"], "left")
                paired = work.save(paired.drop("copy"), "paired")
                kept, trips = paired.where("trip_key is not null"), paired.where("trip_key is null").drop("trip_key")
            start = max(given, default=0)
            added = sequence_numbers(trips, KEY_ORDER, "trip_key", work).withColumn("trip_key", F.col("trip_key") + start)
            last = added.agg(F.coalesce(F.max("trip_key"), F.lit(start))).first()[0]
            keyed = added if kept is None else added.unionByName(kept)
            dated = keyed.withColumns({"year": F.lit(year), "month": F.lit(month)})
            save_version(dated.select(*KEYED_COLUMNS, *PRINT), folder, last_key=last)

    def keys(self) -> DataFrame:
        """``trip_key, year, month`` and the order columns of every trip in the newest deliveries."""
        newest = [version.path for own in self._deliveries() for version in complete_versions(self.spark, own)[-1:]]
        return self.spark.read.parquet(*newest).select(*KEYED_COLUMNS)
