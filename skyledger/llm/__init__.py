"""Operators that prepare a text corpus for training language models.

Conventions shared by all operators:

- Documents are rows with an integer ``doc_id`` and a ``text``. An operator selects only the columns
  it needs, so other input columns never collide with its internal ones.
- Null text is treated as empty. Rows with a null id are ignored, as results cannot reference them.
- Empty input produces an empty result with the usual schema.
- Text length is unlimited, but each text must fit in a single task's memory.
- Each operator documents how it handles duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
