"""Column expressions: account classification and field cleaning.

Every function here returns a ``Column`` built from Spark's native
expressions, so it runs inside whole-stage code generation without a Python
worker.
"""
