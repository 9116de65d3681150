"""starloom: a Spark-native toolkit for building and analysing a dimensional warehouse.

The library profiles, cleans and enriches a flat listing feed, normalises it into a
relational store, loads a star schema with surrogate keys and slowly changing
dimensions, audits and repairs the result, and answers reporting and OLAP
questions.  Every step is a function from DataFrames to DataFrames, so Catalyst
plans the whole chain; the car market is only configuration (``starloom.domain``).
"""

__all__ = ["domain", "session"]
