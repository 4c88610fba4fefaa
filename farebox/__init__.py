"""farebox: a Spark-native batch pipeline for metered taxi-trip deliveries.

Raw monthly deliveries are landed as partitioned Parquet, read across schema changes,
checked row by row against a data contract (accepted rows become a typed silver table
with a gap-free key, the rest are quarantined with every broken rule named), enriched
with zone names, aggregated into gold marts and released only after quality gates
pass. Everything is DataFrame code planned by Catalyst.
"""

__version__ = "0.1.0"
