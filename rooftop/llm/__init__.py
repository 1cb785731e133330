"""Operators that prepare a text corpus for training language models.

Documents are rows with a `doc_id` and a `text`. Unless an operator documents otherwise:

- null text is treated as empty, and malformed UTF-8 is read as U+FFFD;
- every input row produces one output row, even with null ids or duplicate rows;
- an empty table produces an empty result with the usual schema;
- extra columns of any name pass through filters unchanged and are excluded from reports.
"""

import sys

from pyspark import cloudpickle

# Serialize the functions with the tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
