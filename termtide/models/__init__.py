"""Models trained on the weekly shares: peers, segments, regimes, forecasts and anomalies."""

from pyspark import cloudpickle

from termtide.models import kernels

# Pickle the kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kernels)
