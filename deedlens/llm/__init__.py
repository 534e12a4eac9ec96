"""Text corpus preprocessing for language model training.

The operators take a table of documents with the columns ``doc_id`` and ``text``. They share these
conventions, in addition to those in their own docstrings:

- Null text is treated as empty, and text is never truncated.
- Every input row is processed, including duplicates and rows with a null ``doc_id``.
- Other columns never affect the result. Operators that add output columns to the input rows
  overwrite existing columns with the same names.
- Empty input produces an empty result with the same output schema.

Several operators scan their input twice, so pass a materialized table, not an expensive plan.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
