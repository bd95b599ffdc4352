"""Text corpus preprocessing for language model training.

Operators take documents with `doc_id` and `text` columns. Unless documented otherwise, null text is treated
as empty, null or duplicate `doc_id` values get no special handling, each input row produces one output row,
and empty input produces empty output. Text is never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
