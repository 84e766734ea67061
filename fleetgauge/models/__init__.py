"""Statistical models of device behaviour, fitted on data pre-aggregated in Spark."""
