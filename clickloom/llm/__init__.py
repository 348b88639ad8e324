"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They
read only the columns they require, so extra columns can have any name. ``queries`` applies each
operator to a directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
