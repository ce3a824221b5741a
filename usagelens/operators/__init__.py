"""DataFrame-to-DataFrame operators: usage sums, enrichment, window metrics, totals, merges."""
