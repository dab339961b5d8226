"""marketlens: market price time-series analytics on Apache Spark.

Daily and intraday OHLCV bars are landed as a bronze layer, cleaned into
silver (one bar per ticker and date, sector attached) and enriched into gold
(returns, moving averages, RSI, rolling volatility and z-score anomaly
flags).  Reports, screens, correlations and streaming jobs are all
``DataFrame -> DataFrame`` functions built from Spark's own operators.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python tasks (grouped pandas operators, streaming
# state functions) are shipped with the task by value, so executors need no
# separate installation of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
