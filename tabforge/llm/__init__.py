"""Operators for preparing language-model training text at corpus scale.

Each module holds one operator and the query that applies it to the corpus
tables.  Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Executors run functions of these modules; ship their code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
