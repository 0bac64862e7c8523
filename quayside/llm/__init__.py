"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Unless documented otherwise, an operator preserves all input rows and columns and adds its output columns.
An input column with the same name as an output column is replaced; all other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
