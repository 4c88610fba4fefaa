"""Gold marts that stay current as monthly deliveries arrive, without reading earlier trips again.

Every delivery leaves its partial sums behind (:func:`~farebox.operators.marts.trip_parts`). The
marts are the sums of the newest parts of all deliveries, rounded once, so they equal a full
rebuild digit for digit, whatever the order of arrival. Late trips restate the hours, zones
and days that they belong to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.contract import accept_trips
from farebox.operators.curate import typed_trips
from farebox.operators.marts import (
    airport_daily_from_parts,
    hourly_demand_from_parts,
    trip_parts,
    zone_revenue_from_parts,
)
from farebox.plans.layers import Layout
from farebox.sources import fs
from farebox.sources.catalog import materialize_table
from farebox.sources.versions import complete_versions, save_version


@dataclass(frozen=True)
class IncrementalMarts:
    """The three gold marts over the deliveries whose parts lie under ``root``."""

    spark: SparkSession
    root: str
    zones: DataFrame
    layout: Layout = Layout()

    def take(self, delivery: DataFrame, year: int, month: int) -> None:
        """Store the parts of one month's raw trips, in place of those it had before.

        The parts take effect with the last file written. A stopped call changes nothing and can
        be repeated; so can a finished one, as parts are replaced and never added to.
        """
        parts = trip_parts(typed_trips(accept_trips(delivery)))
        save_version(parts.coalesce(1), f"{self.root}/delivery={year:04d}-{month:02d}")

    def parts(self) -> DataFrame:
        """The newest complete parts of every delivery taken so far."""
        kept = [complete_versions(self.spark, folder)[-1:] for folder in fs.children(self.spark, self.root)]
        return self.spark.read.parquet(*(version.path for own in kept for version in own))

    def publish(self) -> DataFrame:
        """Store all three marts from the parts and return the hourly one."""
        parts = self.parts()
        for mart, name in (
            (zone_revenue_from_parts(parts, self.zones), self.layout.zone),
            (airport_daily_from_parts(parts), self.layout.airport),
        ):
            materialize_table(mart, *name.split(".", 1))
        return materialize_table(hourly_demand_from_parts(parts), *self.layout.hourly.split(".", 1))
