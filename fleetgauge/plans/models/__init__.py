"""Statistical models of device behavior."""
