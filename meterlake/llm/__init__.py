"""Operators that turn a raw corpus into training data for language models.

Each module implements one operator. Operators read these input columns by name and ignore others:

    documents     doc_id, text, lang, source
    labels        doc_id, toxic
    embeddings    vec_id, embedding
    pages         page_id, url
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
