"""Ship this package's Python helpers to Spark's Python workers by value.

Pandas UDFs defined in this package are pickled together with their module, so
executors do not need the package installed or on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
