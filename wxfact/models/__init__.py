"""Learned models over the hourly tables, trained and applied with Spark ML."""
