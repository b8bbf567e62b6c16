"""Split shared expenses across program cohorts using effective-dated percentage rules, on Apache Spark."""

import sys

from pyspark import cloudpickle

from apportion.functions.dates import DateRange
from apportion.session import build_session
from apportion.sources.store import Store
from apportion.sources.tables import TableFolder

__all__ = ["DateRange", "Store", "TableFolder", "build_session"]

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
