"""Raw archive maintenance and profiling."""
