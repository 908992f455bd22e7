"""Operators that turn raw documents, embeddings and chat logs into training data for language models.

A *corpus* is a DataFrame with an integer `doc_id` and a string `text`. Operators may scan it several
times, so pass a materialized table. Other columns are passed through or ignored regardless of their
names, except that an output column overwrites an input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
