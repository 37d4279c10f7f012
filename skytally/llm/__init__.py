"""Operators that prepare training data for language models: filtering, deduplication, mixing and packing.

They take documents as tables with ``doc_id`` (an integer) and ``text``, and vectors as tables with ``vec_id``
and ``embedding``. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
