"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Each describes
how it handles edge cases, and all of them follow these rules:

* A document is identified by both its ID and its text, so null or duplicate IDs do not corrupt results.
* Columns that an operator does not read are ignored or passed through, regardless of their names.
* Empty input produces an empty result with the usual schema.
* Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
