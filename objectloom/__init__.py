"""objectloom: publish large tables as identified JSON objects with Spark.

Rows of a source table become JSON objects with a stable handle and
metadata, plus matching search-index documents. Objects live in a salted,
sorted key-value table that supports batch lookup, create, update, delete
and merge. Every operator is a function from DataFrames to DataFrames so
Catalyst can plan, prune and push down the whole job.
"""

__all__ = ["config"]
