"""Preparation of text corpora for language-model training: filter, deduplicate, score, tokenize."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party packages installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
