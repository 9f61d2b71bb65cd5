"""Preparation of text corpora for language-model training: extraction, filtering, deduplication and mixing.

Operators take and return DataFrames. A documents table has ``doc_id``, ``text`` and any number of other columns. Unless
an operator documents otherwise:

- Null text is treated as an empty string, and empty input produces empty output.
- Ids may be missing or duplicated. Rows with the same id and the same values in every column the operator reads are
  treated as one document, and each of them gets that document's result.
- Other columns pass through regardless of name, except that an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
