"""Whole releases: six tables that are built aside, pass the gates and then switch together.

The tables of a release lie in a folder of their own and never change. Each published name is
a view of the live release and of the next one, and both branches ask the same small log which
release is live at the query's own time. A switch is one new line in that log, dated a few
seconds ahead. All views of a query compare it with the same clock reading, so none of them can
see the switch before another does, whenever they list the log's files.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.quality import run_quality_gates
from farebox.operators.strict import release_rules, with_named_zones
from farebox.plans.layers import Layout, build_tables
from farebox.sources import fs
from farebox.sources.catalog import clear_name
from farebox.sources.tables import literal_pattern
from farebox.sources.versions import complete_versions, save_version

_LIVE = "SELECT max_by(release, at) FROM parquet.`{log}` WHERE at <= unix_micros(current_timestamp())"


@dataclass(frozen=True)
class Releases:
    """All releases under ``root``, on storage that every reader reaches.

    ``notice`` is how many seconds ahead a switch is announced. It must exceed the time in
    which a query finds its files, and the difference between the clocks of readers.
    """

    spark: SparkSession
    root: str
    layout: Layout = Layout()
    notice: float = 3.0

    def _folder(self, release: int, table: str) -> str:
        return f"{self.root}/release={release}/{table.split('.')[-1]}"

    @property
    def _log(self) -> str:
        return f"{self.root}/switches"

    def numbers(self) -> list[int]:
        """Every release built so far, complete ones only."""
        found = [path.rpartition("/release=")[2] for path in fs.children(self.spark, self.root)] if fs.exists(self.spark, self.root) else []
        last = self.layout.summary
        return sorted(int(n) for n in found if n.isdigit() and fs.exists(self.spark, f"{self._folder(int(n), last)}/_SUCCESS"))

    def live(self) -> int | None:
        """The release that readers by name see now."""
        if not complete_versions(self.spark, self._log):
            return None
        return self.spark.sql(_LIVE.format(log=f"{literal_pattern(self._log)}/*")).first()[0]

    def table(self, name: str, release: int) -> DataFrame:
        """One table of any release, live or not."""
        return self.spark.read.parquet(self._folder(release, name))

    def build(self, raw: DataFrame, zones: DataFrame) -> int:
        """Write the tables of a new release and return its number; readers by name notice nothing.

        Trips that would fail a gate go to the rejected table with their reason.
        """
        used = [int(n) for p in (fs.children(self.spark, self.root) if fs.exists(self.spark, self.root) else []) if (n := p.rpartition("/release=")[2]).isdigit()]
        release = max(used, default=0) + 1

        def store(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(self._folder(release, name))
            return self.table(name, release)

        build_tables(with_named_zones(raw, zones), zones, store, self.layout, release_rules())
        return release

    def gates(self, release: int, raw: DataFrame) -> DataFrame:
        """The nine gates over a release and the raw trips that it was built from."""
        tables = (self.table(name, release) for name in (self.layout.clean, self.layout.rejected, self.layout.hourly, self.layout.zone, self.layout.airport))
        return run_quality_gates(raw, *tables)

    def publish(self, raw: DataFrame, zones: DataFrame) -> DataFrame:
        """Build a release and make it live if every gate passes; returns the gate rows."""
        release = self.build(raw, zones)
        rows = self.gates(release, raw).collect()
        if all(row.failed_rows == 0 for row in rows):
            self.make_live(release)
        return self.spark.createDataFrame(rows, "position int, name string, status string, failed_rows bigint")

    def make_live(self, release: int) -> None:
        """Switch all names to ``release``, a new or an earlier one; returns once it is live."""
        if release not in self.numbers():
            raise ValueError(f"Release {release} is not complete")
        before = self.live()
        if before is None:  # the first release: its names show nothing before the switch
            self._announce(release, ahead=0.0)
        for name in self.layout.tables:
            self._name(name, sorted({release, before or release}))
        if before not in (None, release):
            time.sleep(max(0.0, self._announce(release, ahead=self.notice) - time.time()))

    def _announce(self, release: int, ahead: float) -> float:
        at = time.time() + ahead
        save_version(self.spark.createDataFrame([(release, int(at * 1e6))], "release int, at long").coalesce(1), self._log)
        return at + 0.001

    def _name(self, name: str, releases: list[int]) -> None:
        """Let ``name`` show whichever of ``releases`` is live; files of the others are not read."""
        columns = {f.name.lower(): f.name for release in releases for f in self.table(name, release).schema}
        schema, table = name.split(".", 1)
        live = _LIVE.format(log=f"{literal_pattern(self._log)}/*")
        root = self.root.replace("'", "\\'")
        branches = []
        for release in releases:
            there = {f.name.lower() for f in self.table(name, release).schema}
            chosen = ", ".join(f"`{own}`" if low in there else f"NULL AS `{own}`" for low, own in columns.items())
            path = literal_pattern(self._folder(release, name))
            branches.append(f"SELECT {chosen} FROM parquet.`{path}` WITH ('basePath' = '{root}') WHERE release = ({live})")
        clear_name(self.spark, schema, table, "VIEW")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.`{table}` AS " + " UNION ALL ".join(branches))

    def contents(self) -> DataFrame:
        """``release, table_name, rows, is_live`` for every table of every complete release."""
        live = self.live()
        counts = [
            self.table(name, release)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(release).cast("long").alias("release"), F.lit(name).alias("table_name"), "rows", F.lit(release == live).alias("is_live"))
            for release in self.numbers()
            for name in self.layout.tables
        ]
        found = self.spark.createDataFrame([], "release long, table_name string, rows long, is_live boolean")
        for count in counts:
            found = found.unionByName(count)
        return found
