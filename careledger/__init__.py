"""PySpark appointment reports and periodic extracts for a hospital network.

``functions`` contains column expressions, ``operators`` generic DataFrame transformations,
``sources`` and ``sinks`` the readers and writers, and ``plans`` and ``streaming`` the jobs built
from them.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the workbook helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
