"""End-to-end jobs composed from the operators, and runnable per-query jobs."""
