"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. The numerical steps run on
Arrow batches inside Spark tasks. Their code is pickled by value, so executors need numpy, pyarrow,
xxhash, zstandard and tokenizers installed, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
