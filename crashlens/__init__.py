"""crashlens: crash-record analytics on Apache Spark.

Loads police crash extracts (crashes, units, persons, charges, property damage, licence
endorsements and restrictions), de-duplicates them and answers questions about
fatalities, injuries, hit-and-runs, alcohol, vehicle damage and speeding as lazy
DataFrame plans, in batch or as Structured Streaming jobs.
"""

__version__ = "0.1.0"
