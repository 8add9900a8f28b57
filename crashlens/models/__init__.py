"""Spark ML models trained on the crash tables."""
