"""quantfold: multi-series daily price analytics and forecasting on Spark.

Every operator is a ``DataFrame -> DataFrame`` function keyed by ``ticker``
and ordered by ``date``, so one job computes indicators, training windows,
model scores and forecasts for all series at once.
"""

import sys

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value into pandas stages.

    Python workers then run the grouped stages without the package being
    installed on every executor.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
