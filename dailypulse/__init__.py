"""Daily product KPIs of a social app's feed and messenger, computed with PySpark.

``dailypulse.jobs`` has one entry point per query, taking ``(spark, data_dir)``.
The packages underneath hold the reusable parts: column expressions
(``functions``), readers and the report store (``sources``), metric
operators (``operators``), the reports and backfills built from them
(``plans``) and their streaming versions (``streaming``).
"""
