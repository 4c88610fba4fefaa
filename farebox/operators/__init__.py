"""DataFrame → DataFrame operators: contract, curation, keys, enrichment, marts, quality."""
