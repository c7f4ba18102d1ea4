"""ledgerline: contract-checked batch and streaming jobs over financial transactions, on Spark.

The library turns landed transaction rows into a raw layer, checks it against a declarative
data contract, cleans it into a typed Silver layer and answers analytical questions over it
(Gold tables, audits, graph and learned jobs). Every step is a DataFrame operator built from
Spark's own expressions, so Catalyst plans it and the work is spread over the cluster.

Subpackages:

- ``functions``: Column expressions (value cleaning, epoch rendering, decimal formatting).
- ``operators``: DataFrame-to-DataFrame building blocks (means, ranking, dedupe, graph, sketches).
- ``quality``: the data-contract rule registry and the contract runner.
- ``sources``: reading and writing layers safely.
- ``plans``: the jobs, each taking ``(spark, data_dir)`` and returning a DataFrame.
- ``streaming``: Structured Streaming versions of the landing jobs.
"""

__version__ = "0.1.0"
