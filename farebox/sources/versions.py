"""Stored tables that are replaced as a whole, version by version.

Each version of a table is a folder of its own, numbered from 1. It counts once Spark's
``_SUCCESS`` marker lies in it, so a stopped write leaves the version before it in force, and
readers of an older version keep their files. Whole numbers about a version can stand in its
name, where they appear and disappear with it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from farebox.sources import fs

_NAME = re.compile(r"/version=(\d+)((?:,\w+=\d+)*)$")


@dataclass(frozen=True)
class Version:
    """One complete version: its number, where it lies, and what its name says about it."""

    number: int
    path: str
    notes: dict[str, int] = field(default_factory=dict)


def _named(spark: SparkSession, folder: str) -> list[Version]:
    found = []
    for path in fs.children(spark, folder) if fs.exists(spark, folder) else []:
        if name := _NAME.search(path):
            notes = dict(note.split("=") for note in name[2].split(",") if note)
            found.append(Version(int(name[1]), path, {key: int(value) for key, value in notes.items()}))
    return sorted(found, key=lambda version: version.number)


def complete_versions(spark: SparkSession, folder: str) -> list[Version]:
    """All complete versions under ``folder``, oldest first."""
    return [version for version in _named(spark, folder) if fs.exists(spark, f"{version.path}/_SUCCESS")]


def save_version(df: DataFrame, folder: str, **notes: int) -> Version:
    """Write ``df`` as the next version under ``folder``."""
    taken = _named(df.sparkSession, folder)
    number = taken[-1].number + 1 if taken else 1
    name = ",".join([f"version={number}", *(f"{key}={value}" for key, value in notes.items())])
    df.write.parquet(f"{folder}/{name}")
    return Version(number, f"{folder}/{name}", notes)
