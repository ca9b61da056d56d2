"""Operators for preparing language-model training text.

Each module holds one operator: functions on DataFrames with their own
parameters, and one job ``(spark, tables_dir) -> DataFrame`` that applies the
operator to a whole stored table. Shared helpers are in ``arrays`` (Arrow text
to numpy), ``storage`` (intermediate tables), ``fitting`` (gradient descent)
and ``components`` (connected components).
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so that
# nothing has to be installed there besides Spark and the packages they import.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
