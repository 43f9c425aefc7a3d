"""clicktrail: session analytics and next-item recommendation as Spark jobs.

The package's Python task functions (Arrow and pandas batches) are pickled by
value, so executors run them without the package being installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
