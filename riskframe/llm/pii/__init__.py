"""PII detection and redaction using gradient-boosted trees over candidate spans.

``candidates`` generates spans and extracts their features, ``boosting`` fits and calibrates the
trees, ``examples`` generates synthetic training data for unlabelled corpora, and ``redaction``
contains the Spark jobs.
"""
