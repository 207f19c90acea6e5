"""Operators that turn a raw text corpus into training data for language models.

This subpackage is optional: nothing else in the library imports it. Its task code is pickled by
value and shipped with each job, so executors need its dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
