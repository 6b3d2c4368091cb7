"""Spark MLlib models trained on filings, each evaluated on an out-of-time holdout set."""
