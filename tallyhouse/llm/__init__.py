"""Operators that turn a document corpus into training data for language models.

Nothing else in the library depends on this package. Its operators share these rules:

- They read only the columns that they name, so other columns may have any name.
- `language_id.predict`, `byte_bpe.encode` and `byte_bpe.decode` map rows one to one, whatever their
  ids. The others refer to rows by id, and see their input through `corpus.one_row_per_id`: rows
  without an id take no part, and rows that share an id count as one.
- An empty table gives an empty result with the usual columns.
- They run jobs when called, and keep intermediate tables in the shared checkpoint folder. No result
  depends on partitioning or row order, so the work of a lost executor can simply be done again.
"""

import sys

from pyspark import cloudpickle

# Task code travels with its tasks, so that executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
