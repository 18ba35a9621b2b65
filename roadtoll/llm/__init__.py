"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. ``jobs`` applies each operator to the
tables in a data directory. Unless documented otherwise, every operator follows these rules:

- Each input row is a document, even if its id is null or duplicated, and yields one output row.
- Null text is treated as empty, and texts are never truncated.
- Empty input produces empty output with the usual schema.
- Output columns overwrite input columns of the same name. Other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
