"""Survey statistics and regression as Spark jobs.

``operators`` prepare and describe respondent tables, ``models`` fit and report regressions,
``sources`` and ``streaming`` handle I/O, ``study`` combines them into end-to-end jobs, and
``plans`` exposes every step as a query over a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so the package does not have to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
