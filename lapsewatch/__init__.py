"""Expiry reminders and billing analytics for a subscription service, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value, so this package does not need to be installed on
# the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
