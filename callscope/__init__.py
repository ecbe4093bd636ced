"""callscope: service-to-service call-log analytics on Apache Spark.

The library turns raw client log lines into a table of timed calls (each
request paired with its emitter's next response) and answers questions about
that table as Spark DataFrames: who calls whom and how often, how slow each
edge and method is, how deep each service sits in a trace or span, and what a
dashboard selection (trace, span, caller, edge, time range) shows.

Every operator is a plain function from DataFrames to a DataFrame built from
built-in Spark SQL expressions, joins, windows and aggregations, so Catalyst
plans it and nothing is collected to Spark's driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
