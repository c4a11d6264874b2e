"""Listing analytics on Spark.

Jobs that turn stored property-portal pages and listing exports into clean
listings, value every listing against comparable ones, rank resale
candidates, and build digests, reports, alert queues and subscriber state.
Every job is a DataFrame transformation; see ``tasador.plans.jobs`` for the
runnable entry points.
"""

import sys

from pyspark import cloudpickle

# Ship this package's Python helpers (the few pandas UDFs) to executors by
# value, so workers need no separate install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["config", "schemas"]
