-- The distinct stored windows that cover events of exactly one whole minute.
SELECT DISTINCT * FROM ${flat_windows} WHERE whole_minute AND num_events >= 1
