"""DataFrame-to-DataFrame operators: bars, labels, alignment, merges, indicators, metrics."""
