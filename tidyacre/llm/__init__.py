"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package.
"""

from pyspark import cloudpickle

import tidyacre

# Pickle the library by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(tidyacre)
