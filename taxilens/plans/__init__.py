"""Query plans over a data folder and the jobs that compose them.

Each query function takes ``(spark, data_dir)``: it reads the tables it needs
from ``data_dir`` (``<data_dir>/<table>.parquet``), composes operators and
returns a lazy DataFrame. Where a query's result can also be stated in SQL,
the SQL text sits beside it as a module constant so tests can compare the
two engines.
"""
