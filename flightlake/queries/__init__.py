"""The library's jobs, exposed as functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the raw tables (see ``sources.raw``). Queries that write data use a temporary
lake in the shared workspace and return the result read back from it.

Queries expressible in plain SQL have a reference query of the same name in ``sql/``, used by tests.
"""
