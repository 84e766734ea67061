"""Monitoring for the topic, streaming jobs and device clocks."""
