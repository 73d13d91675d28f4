"""Corpus preprocessing for language-model training: filtering, scanning, fingerprinting and mixing.

Operators take a DataFrame with a ``text`` column. Unless documented otherwise, they return every
input row, including duplicates, with result columns added. Result columns overwrite input columns
of the same name; all others pass through, including nulls. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
