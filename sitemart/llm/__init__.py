"""Preparation of text corpora for training language models. See ``README.md`` in this folder.

Nothing else in the library imports this package. Task code is pickled by value, so executors need
the package's third-party dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
