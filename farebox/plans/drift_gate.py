"""A gate that stops a delivery whose amounts are distributed unlike those before it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.drift import judged_shift, value_sketches
from farebox.sources import fs
from farebox.sources.versions import complete_versions, save_version


@dataclass(frozen=True)
class DriftGate:
    """Judges deliveries by the summaries that earlier ones left under ``root``."""

    spark: SparkSession
    root: str
    most: float = 0.1

    def judge(self, delivery: DataFrame, year: int, month: int) -> DataFrame:
        """``year, month, column_name, value_count, shift, status`` for one month's raw trips.

        Stores the month's summary in place of an earlier one. Months that failed count among
        the earlier ones too; later months do not.
        """
        own = f"{self.root}/delivery={year:04d}-{month:02d}"
        now = self.spark.read.parquet(save_version(value_sketches(delivery), own).path)
        before = [folder for folder in fs.children(self.spark, self.root) if folder < own]
        stored = [version.path for folder in before for version in complete_versions(self.spark, folder)[-1:]]
        earlier = self.spark.read.parquet(*stored) if stored else now.where("false")
        return judged_shift(now, earlier, self.most).select(F.lit(year).alias("year"), F.lit(month).alias("month"), "*")
