"""Operators that prepare text for language-model training: cleaning,
de-duplication, decontamination, formatting and tokenisation."""

import sys

from pyspark import cloudpickle

# Task functions travel with their code, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
