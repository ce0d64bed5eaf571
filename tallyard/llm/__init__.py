"""Preparing text corpora for language-model training.

All operators handle the following edge cases the same way. Their docstrings cover any others.

- Null text is treated as empty, and text is never truncated.
- Every row is a document and gets its own result, including duplicates and rows with a null id.
- Other columns pass through. A column with the same name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
