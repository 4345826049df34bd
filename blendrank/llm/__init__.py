"""Operators that prepare web text for training language models. Nothing else in the library depends on them.

Documents are rows with a ``doc_id`` and a ``text``. Unless an operator says otherwise:

* Every row is a document, so a repeated row is an exact duplicate. Ids may be null or non-unique.
* Null text is treated as empty. Text is never truncated.
* Other columns are never read, regardless of their names. Reports omit them and filters pass them through unchanged.
* Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle the helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
