"""Event durations: the daily percentile report and related queries."""
