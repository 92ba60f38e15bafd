"""Operators that prepare a corpus of documents for training a language model.

Each takes a DataFrame with a string column `text` and, where documented, an integer `doc_id`.
Unless a docstring says otherwise:

- null text is treated as an empty string, and long text is never truncated;
- operators that add columns preserve all rows, including duplicates, and accept empty input;
- an added column overwrites an input column of the same name, and other columns pass through.
"""

import sys

from pyspark import cloudpickle

# Pickle by value, as in the rest of the library, so workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
