"""Spark-native jobs for ledger ingestion, click-stream enrichment, change capture and stream health.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL expressions,
so the same code runs on a laptop and on a large cluster. Job-level entry points in
:mod:`tributary.plans` take a ``SparkSession`` and the folder that holds the input tables.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python tasks run on executors that do
    not have the package installed (clusters may still ship it with ``--py-files``)."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
