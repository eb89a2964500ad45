"""Text corpus preprocessing for language model training.

Document operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented
otherwise, they handle edge cases as follows:

- Null text is treated as empty, and texts are never truncated.
- A null ``doc_id`` is a valid ID and sorts first.
- Each input row produces one output row, and duplicate rows get the same result.
- Empty input produces an empty result with the usual schema.
- Extra columns are passed through, but are overwritten by output columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package by value with task closures, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
