"""Text corpus preparation for language model training.

Nothing else in the library imports this subpackage. Its operators take and return DataFrames, and
``queries`` applies them to the tables in a data directory.
"""

from pyspark import cloudpickle

import playcurve

# Pickle functions by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(playcurve)
