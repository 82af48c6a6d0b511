"""Weather-risk analytics on Spark.

Daily forecasts are fetched for a list of cities (bronze), flattened and typed (silver), scored for
risk (gold) and merged into a star schema, from which reports and dashboard metrics are computed.
"""

__version__ = "0.1.0"
