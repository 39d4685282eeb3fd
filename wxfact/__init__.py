"""wxfact: hourly station weather and solar irradiance analytics on Spark.

The package turns landed observation files and solar feed responses into typed
UTC tables, joins them into an hourly fact table and answers daily, hourly,
per-location, quality and streaming questions about them. Every operator is a
lazy DataFrame-in, DataFrame-out function built from Spark expressions.
"""

__version__ = "0.1.0"
