"""Operators that prepare a text corpus for training language models.

They filter, deduplicate, redact, mix, score, shard, pack and search documents. The rest of the
library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
