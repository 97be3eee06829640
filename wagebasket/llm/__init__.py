"""Training corpus preparation: filtering, deduplication, mixing, packing and file formats.

The rest of the library does not import this package. ``jobs`` applies each operator to a directory
of tables.

Operators that add columns overwrite input columns with the same names and preserve all others.
Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only requires
rerunning its in-flight tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
