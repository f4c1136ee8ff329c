"""ferry: move relational tables between systems with Spark, reshape them and prove they arrived intact.

The library is a set of DataFrame-to-DataFrame functions:

* ``ferry.sources``   read and write tables: Parquet, JDBC, the tilde-separated interchange format, blob files.
* ``ferry.functions`` column expressions: value encoding and decoding, tree-path helpers.
* ``ferry.operators`` generic jobs: conforming, audits, counts, keys, hierarchies, graphs, joins, blobs.
* ``ferry.plans``     the named jobs over the sample company database, each a function of (spark, root).
* ``ferry.streaming`` Structured Streaming versions of the export, load and audit jobs.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Ship this package's functions to Python workers by value, so executors need not have the
    package installed for the few steps that run Python (footer reads, blob files)."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
