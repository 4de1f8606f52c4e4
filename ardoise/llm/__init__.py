"""Text preparation for LLM training: filtering, deduplication, tokenization, packing, search and chat formatting.

Nothing else in the library imports this package. Its operators follow three conventions:

- Documents are rows with a `doc_id` and a `text`. Null text is treated as empty, and text is never truncated.
- An operator either adds columns to its input, replacing any of the same name, or returns only its own columns.
- Intermediate tables are written under `spark.checkpoint.dir`, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
