"""Operators that turn crawled pages and documents into training data for language models.

Document operators read the ``text`` column and return one row per input row, including duplicates.
The result has the passthrough columns named in ``keep``, followed by the operator's output columns.
An output column replaces a passthrough column of the same name, and other input columns never cause
name collisions. Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
