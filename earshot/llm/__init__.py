"""Text corpus preprocessing for language model training.

Documents are rows with `doc_id` and `text` columns; pages are rows with `url` and `html` columns.
Any column may be null, and null text is treated as an empty string. Empty input produces empty
output. Operators that add columns overwrite existing columns of the same name and pass all other
columns through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
