"""PySpark jobs that model weekly case counts, classify short questions and prepare training corpora."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions and their helpers by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
