import sys

from pyspark import cloudpickle

# Pickle by value: models defined in tests run on executors, which cannot import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
