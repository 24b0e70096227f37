"""tillroll: retail sales analytics on Apache Spark.

The package turns a typed sales export, raw store CSV uploads, customer and
product exports and a live JSON sales feed into validated tables, a star
schema, revenue reports, dashboard datasets and streaming alerts. Every
operator is a plain function from DataFrames to a DataFrame built from Spark's
own expressions, so Catalyst can prune, push down and plan it.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
