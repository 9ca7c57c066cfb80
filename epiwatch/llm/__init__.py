"""Preparing large text collections for language-model training.

Each module holds one operator on DataFrames and a thin report over a data
folder (``{folder}/documents.parquet`` and its neighbours). Nothing else in
the library imports this subpackage.

The functions that run inside tasks are shipped to the executors by value,
so executors need only numpy, pyarrow and, for tokens, ``tokenizers``.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
