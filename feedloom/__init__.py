"""feedloom: news-feed ingestion and topic analytics on Apache Spark.

Feed lists become validated, deduplicated fetch lists; fetch snapshots become
entries; entries become clean, deduplicated, language-tagged articles with error
reports and run counters; articles accumulate in an append-only history that
feeds topic detection (summaries, TF-IDF, similarity, clusters, views).

Every operator takes and returns DataFrames and leaves physical planning to
Catalyst. Python runs inside tasks only where Spark has no built-in equivalent:
HTML entity decoding, XML parsing of feed documents and fetching.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python workers may start in a directory where this package is not
# importable; ship the package's functions with each task instead of
# referring to them by module name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
