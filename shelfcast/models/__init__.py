"""Training, persistence and scoring of demand models."""

from pyspark import cloudpickle

from shelfcast.models import trees

# Pickle the trees module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(trees)
