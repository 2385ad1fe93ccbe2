"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- empty input produces an empty result with the usual output schema;
- other columns are never read, so their names cannot collide with output columns;
- per-document operators return one row per input row, regardless of its id;
- cross-document operators return one row per document retained by ``corpus.deduplicate_by_doc_id``.

Words, n-grams and byte windows are compared by 64-bit hashes where noted in the module's documentation.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
