"""Prepare text corpora for training: cleaning, deduplication, mixing, encoding and sharding.

A corpus is a DataFrame with a bigint `doc_id` and a string `text`; some operators also read `lang`
and `source`. Each operator documents how it handles nulls, empty texts, ties and duplicate rows.
The following rules apply to all operators:

- Texts are never truncated on read, regardless of length.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect an operator, regardless of their names. Functions that return the
  input documents pass these columns through.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only its dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
