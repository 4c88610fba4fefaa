"""Sources and sinks: readers, landing, catalog tables and CSV export."""
