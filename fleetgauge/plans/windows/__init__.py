"""Event-time window aggregates per device."""
