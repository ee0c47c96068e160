"""Operators that turn raw pages and documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``; pages have a ``page_id``, a ``url`` and
``html``. Unless an operator documents otherwise, null text is treated as empty, every input row
(including duplicates) produces one output row, other columns are ignored, and empty input produces
empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
