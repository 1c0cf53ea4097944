"""Predefined jobs that run on a directory of input tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` in its domain's ``jobs`` module. Jobs that
write output read it back and return it; see :mod:`recordflow.plans.running` for output locations.
"""
