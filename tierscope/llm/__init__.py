"""Operators that prepare text for training language models: scoring, deduplication, filtering and mixing.

Unless documented otherwise, each operator takes a DataFrame with an integer `doc_id` and a `text`
column, and returns every row with result columns added. All operators handle edge cases the same way:

- Null text is treated as an empty string, and long text is never truncated.
- Each row is a separate document, even if its `doc_id` is null or duplicated.
- Other columns pass through, unless overwritten by a result column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
