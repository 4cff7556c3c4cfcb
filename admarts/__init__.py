"""Daily advertising marts on Spark.

Turns raw ad impression and tag-event logs into cleaned silver tables,
daily marts per dimension, audit tables and per-run metrics.  Every step is
a DataFrame-to-DataFrame operator built from Spark's own expressions, so
Catalyst plans the whole job and it scales out with the cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python steps (Arrow-batched pandas functions) are shipped to executors by
# value, so the library need not be installed on every worker.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
