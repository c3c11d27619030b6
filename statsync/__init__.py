"""statsync: keep mirrored statistics directories in sync and report on them, on Spark.

The library is a set of DataFrame transformations and Spark jobs:

* ``sources`` / ``sinks``: reading the raw tables, delimited series files and JSON
  payloads; writing objects, reports and audit rows.
* ``functions``: column expressions (Unicode trimming, strict number parsing, link
  extraction, URL resolution, JSON field handling).
* ``operators``: reusable DataFrame operators (keep-last, arg-max per group,
  size-checked dimension joins, snapshot diff).
* ``plans``: the jobs themselves, one function per report, each taking
  ``(spark, data_dir)``.
* ``streaming``: Structured Streaming jobs over store notifications and series lines.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions by value when Spark sends them to Python
    workers, so executors need not have the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
