"""The ingestion and reporting jobs, one module per data domain.

Each module has pure transformations (DataFrame in, DataFrame out), ``run_*``
jobs that read a folder of tables and apply them, and reference SQL used by
the tests to check the jobs.
"""
