"""civicpulse: Spark-native pipeline and analytics for municipal service requests.

Raw request records arrive from a city's paged JSON API. This package lands
them, loads them into an append-only raw table without storing a version
twice, stages them into typed columns, keeps a current-state fact table with a
time-versioned ward dimension and a type-2 change history, runs data-quality
checks, and answers analytical questions (resolution times, repeat complaints,
redistricting impact) over the whole history.

Every job is a function from DataFrames (or table paths) to a lazy DataFrame,
so Catalyst plans, prunes and pushes down the whole chain.
"""

__version__ = "0.1.0"
