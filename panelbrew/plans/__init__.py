"""Jobs: compositions of sources and operators, each a function of (spark, base_dir).

``base_dir`` is the folder holding the staging tables as ``<name>.parquet``. Every job
returns a lazy DataFrame; jobs that persist their result write it first and return the
stored table.
"""
