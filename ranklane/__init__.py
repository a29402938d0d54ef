"""ranklane: recommendation-data analytics on Spark.

Event ingestion, feature snapshots, leak-free training sets, model
training, bulk recommendation, evaluation and monitoring, all written as
lazy DataFrame transformations.
"""

__version__ = "0.1.0"
