"""Spark jobs for ingestion, data quality checks and analytics across a network of museums.

Jobs are exposed in ``vitrina.jobs``. Run them from the command line with ``python -m vitrina``.
"""
