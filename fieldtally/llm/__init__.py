"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Unless documented otherwise, `docs` is a DataFrame with a long `doc_id` column and a string `text` column, and:

- null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD;
- IDs may be null or duplicated, and every input row gets its own result;
- extra columns never affect the result, regardless of their names;
- each text is processed in full, so task memory is proportional to the task's longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
