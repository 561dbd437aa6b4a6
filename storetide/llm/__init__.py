"""Prepare a text corpus for language-model training: filtering, deduplication, mixing and packing.

Every operator takes ``docs``, a DataFrame with an integer ``doc_id`` and a string ``text``. Unless its own
docstring says otherwise:

* null text is treated as empty, and a null ``doc_id`` is passed through like any other value;
* reports have one row per input row, including duplicates, and empty input produces empty output;
* other columns may have any name. Reports ignore them, and functions that return documents keep them unchanged;
* each text is loaded in full, so a task's memory usage is proportional to its longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
