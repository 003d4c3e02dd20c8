"""Operators that turn a web-scale corpus into training data for language models.

The rest of the library does not depend on this subpackage. See ``README.md`` in this directory for
an overview. The ``queries`` module applies each operator to the tables in a corpus directory.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
