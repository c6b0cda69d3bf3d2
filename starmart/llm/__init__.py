"""Operators that prepare a text corpus for training language models.

=====================  ===========================================================================
``html_extraction``    Main content extraction using each host's consensus container path
``language_id``        Language identification from characters, markup and URL
``toxicity``           Toxicity scoring, after ``deobfuscation`` has restored obfuscated words
``quality``            Bradley-Terry quality ranking learned from preference pairs
``pitman_yor``         Perplexity under a hierarchical Pitman-Yor language model
``near_duplicates``    Near-duplicate clustering by weighted Jaccard similarity
``decontamination``    Benchmark contamination detection, robust to changed numbers, names and units
``mixing``             Sampling rates that give each domain its target share of tokens
``chat_layouts``       Normalization of known chat layouts into turns for ``chat_template``
``top_k``              Exact top-k maximum inner product search
=====================  ===========================================================================

``jobs`` runs them on a directory of Parquet tables. Each operator selects only the columns it
needs, so extra columns never cause name collisions. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
