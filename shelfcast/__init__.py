"""Shelfcast: retail demand forecasting and stock planning on Apache Spark.

Builds a store-by-item panel from daily unit sales, a calendar and weekly prices, then derives
features, forecasts, and a recommended stock level for each store and item.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
