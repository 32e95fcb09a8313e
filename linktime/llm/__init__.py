"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Each operator takes and returns DataFrames:

- ``warc`` archives web pages, and ``style_tree`` extracts their main content.
- ``language`` detects the language of documents and of spans in mixed-language documents.
- ``exact_dedup`` and ``near_dedup`` find duplicates; ``decontamination`` finds benchmark overlaps.
- ``secret_scan`` detects keys and tokens, and ``surrogates`` replaces PII.
- ``chat`` renders logged conversations, and ``mixing`` schedules sources by weight.

``queries`` runs each operator on a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle Python task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
