"""Operators that prepare text corpora for training language models.

Each module defines one DataFrame-to-DataFrame operator; ``queries`` applies them to a folder of
tables. Nothing else in the library depends on this package.

All operators treat null text as an empty string and accept empty tables. Operators that pass input
columns through overwrite any with the same name as an output column and leave the rest unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
