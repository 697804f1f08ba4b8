"""Reusable DataFrame operators that have no built-in Spark equivalent."""
