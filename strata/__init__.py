"""strata: a PySpark library for a layered taxi-trip lake and its question-answering logs.

Raw monthly trip files land in dated snapshots, are conformed into typed trusted
tables, and are modelled as a star schema (one fact, five coded dimensions and a
calendar).  On top of the star the library offers data profiling, dashboard KPIs,
parameterised read-only SQL, and batch operators over document corpora, question
requests, model replies and chat conversation logs.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's
own relational operators, so Catalyst plans, prunes and pushes down the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
