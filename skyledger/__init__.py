"""Flight-delay analytics on Spark.

Raw on-time extracts are merged, cleaned into analysis, cancelled and diverted
flights, rolled up into four additive tables and queried for the riskiest routes
and the delay profiles by hour, month and origin state.
"""

__version__ = "0.1.0"
