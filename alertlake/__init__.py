"""Ingest JSON alert files with Spark: decode, enrich, archive, forward, replay and report."""

import sys

from pyspark import cloudpickle

from alertlake.settings import InputSpec, Settings

__all__ = ["InputSpec", "Settings"]

# Pickle the few executor-side helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
