"""Text corpus preparation for language-model training: filtering, deduplication, mixing and packing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Words are delimited by ASCII whitespace
(space and the control characters from tab to carriage return). An operator's output columns overwrite input
columns of the same name; other input columns never conflict with its intermediate columns.

Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
