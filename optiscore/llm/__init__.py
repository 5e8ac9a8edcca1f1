"""Preparing text corpora for language-model training, one module per job.

Each operator takes a DataFrame, reads only the columns it names and returns a
table keyed by the document; other input columns are ignored, whatever they
are called.  ``queries`` applies every operator to a warehouse folder.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors travel with their code, so that the package need
# not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
