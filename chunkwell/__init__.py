"""Document ingestion and semantic retrieval on Apache Spark.

PDFs are split into overlapping word chunks, which are embedded and stored as records in named
collections. Queries return the nearest records by cosine distance. See ``chunkwell.jobs`` for
the entry points and ``chunkwell.operators`` for the DataFrame transformations they use.
"""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run in Python workers by value, so executors need numpy and pyarrow
# but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
