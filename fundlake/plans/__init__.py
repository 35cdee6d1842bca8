"""Jobs composed from the primitives: cleaning, warehouse, reports, metrics,
scorecard, return distribution and data quality."""
