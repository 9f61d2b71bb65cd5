"""Built-in reports over a data directory containing the tables defined in ``sources.tables``.

Each report is a function taking ``(spark, data_dir)``. Reports that can be expressed in SQL have a DuckDB
reference query named ``<REPORT_NAME>_SQL`` in the same module, and the tests compare the two results.
"""
