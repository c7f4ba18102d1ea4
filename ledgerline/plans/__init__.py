"""Jobs: each public job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the tables as ``<name>.parquet``. Jobs that write take their
output folders from the session's shared checkpoint folder (see :mod:`ledgerline.session`) or
from explicit arguments of the lower-level functions they call.
"""
