"""Text corpus preparation for language model training: filtering, deduplication, mixing, scoring and encoding.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns. They read only the
columns they specify; extra columns of any name are ignored, and are passed through by the
filters. Null text is treated as empty, text is never truncated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
