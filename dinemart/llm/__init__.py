"""Prepare a text corpus for language model training: filtering, scanning, scoring and tokenization.

Each operator takes a DataFrame with a text column and returns one row per input row with added
columns, so empty input produces empty output and duplicate rows are preserved. An input column with
the same name as an output column is overwritten; all others pass through unchanged. Null text is
treated as empty. Text is never truncated, and no operator requires ids to be present or unique.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with the job and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
