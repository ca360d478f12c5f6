"""Named reports and jobs, each a function that takes a Spark session and the directory of input tables.

The input directory is never modified. Jobs that write take an ``output_dir`` for their warehouse and resume from
its existing state if it is reused. By default, they create a new directory under ``spark.checkpoint.dir``.
A warehouse can also be passed as the input directory to report on the tables written by earlier jobs.

Where a query can be expressed in SQL, ``sql/<name>.sql`` holds a DuckDB reference implementation, written for
clarity rather than speed. The tests compare each query against its reference.
"""
