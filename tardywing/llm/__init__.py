"""Operators that turn a raw text corpus into training data for language models.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Other columns,
regardless of name, are ignored by reporting operators and passed through by filtering operators.
Null text is treated as empty, and empty input gives empty output.

- ``quality``, ``toxicity``, ``kneser_ney``: scores for filtering.
- ``exact_dedup``, ``simhash``, ``repeated_spans``: exact, fuzzy and substring deduplication.
- ``byte_bpe``, ``packing``, ``sharding``: tokenisation, sequence packing and sharding.
- ``top_k``: exact nearest-neighbour search over embeddings.
- ``queries``: a job for each operator, called as ``job(spark, data_dir)``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
