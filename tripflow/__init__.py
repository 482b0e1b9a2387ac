"""tripflow: trip analytics and data-quality jobs on Spark.

Raw taxi trip records are cleaned, deduplicated and enriched into a trip fact,
summarised by pickup zone, hour and day, loaded into partitioned lake tables and
relational serving tables in a way that is safe to repeat, and checked by
declarative rules that compile to Spark aggregates.
"""

__version__ = "0.1.0"
