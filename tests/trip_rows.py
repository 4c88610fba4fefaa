"""Builders of small trip and zone tables for tests (all values are made up for the tests)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

YELLOW_SCHEMA = StructType(
    [
        StructField("VendorID", LongType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("RatecodeID", LongType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("PULocationID", LongType()),
        StructField("DOLocationID", LongType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("Airport_fee", DoubleType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
    ]
)

# A valid twelve-minute trip; tests override single fields.
VALID = {
    "VendorID": 1,
    "tpep_pickup_datetime": datetime(2024, 1, 1, 10, 0, 0),
    "tpep_dropoff_datetime": datetime(2024, 1, 1, 10, 12, 0),
    "passenger_count": 1,
    "trip_distance": 2.5,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 161,
    "DOLocationID": 236,
    "payment_type": 1,
    "fare_amount": 12.5,
    "extra": 1.0,
    "mta_tax": 0.5,
    "tip_amount": 3.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 20.0,
    "congestion_surcharge": 2.5,
    "Airport_fee": 0.0,
    "year": 2024,
    "month": 1,
}

ZONE_ROWS = [
    (132, "Queens", "JFK Airport", "Airports"),
    (138, "Queens", "LaGuardia Airport", "Airports"),
    (161, "Manhattan", "Midtown Center", "Yellow Zone"),
    (236, "Manhattan", "Upper East Side North", "Yellow Zone"),
    (237, "Manhattan", "Upper East Side South", "Yellow Zone"),
]


def trip(**overrides) -> dict:
    row = dict(VALID)
    row.update(overrides)
    return row


def trips(spark: SparkSession, rows: list[dict], partitions: int | None = None) -> DataFrame:
    data = [tuple(r.get(f.name) for f in YELLOW_SCHEMA.fields) for r in rows]
    df = spark.createDataFrame(data, YELLOW_SCHEMA)
    return df.repartition(partitions) if partitions else df


def zones(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(
        rows if rows is not None else ZONE_ROWS,
        "LocationID bigint, Borough string, Zone string, service_zone string",
    )
