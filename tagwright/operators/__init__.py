"""DataFrame-to-DataFrame steps: response tables, splits, features, models, metrics."""

import sys

from pyspark import cloudpickle

# Functions of these modules travel to the tasks with the plan, so executors need no copy
# of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
