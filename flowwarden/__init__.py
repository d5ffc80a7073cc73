"""flowwarden: network-flow intrusion detection and alert triage on Apache Spark.

The package is organised by role:

* ``sources``    -- readers for flow captures, sensor/SIEM logs and the alert store
* ``functions``  -- Column expressions (label maps, protocol numbers, risk, text rules)
* ``operators``  -- DataFrame -> DataFrame building blocks (windows, sampling, metrics, ...)
* ``plans``      -- end-to-end jobs that read tables from a data folder and compose operators
* ``streaming``  -- Structured Streaming versions of the live jobs
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so executors need not have it installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
