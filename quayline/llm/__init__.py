"""Text preprocessing for LLM training: filtering, deduplication, scoring, tokenization and archiving.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

from quayline.functions import columns

# Pickle these modules by value so that the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(columns)
