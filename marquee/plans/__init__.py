"""Reports over the catalog.

Each module holds pure functions (DataFrames in, DataFrame out), a
``run_<name>(spark, tables_dir)`` job per report that binds the tables from a
folder of Parquet files, and, where a report's result can be stated in plain
SQL, that SQL as a constant beside the code, used to test it.
"""
