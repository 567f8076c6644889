"""Generate ranked merchant-category offers from card transactions with Spark.

A *user* is a card account and an *item* is a merchant category. A *rating* is derived from purchases,
a *score* is predicted by a model, and an *offer* is a high-scoring item labeled with its catalog description.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task helpers by value, so executors need numpy and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
