"""Shared column expressions that have no Spark built-in equivalent."""
