"""Operators that turn a raw text corpus into training data for language models.

Each module implements one operator as a DataFrame transformation. ``kernels`` contains the numerical
routines that run on executors, and ``queries`` applies each operator to a data folder. The rest of the
library does not depend on this package.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text``. All operators follow these rules:

* Null text is treated as empty, and text is never truncated, regardless of length.
* Operators that only add columns (language, quality, HTML) process each row independently.
* All other operators identify rows by ID. They ignore rows with a null ID and deduplicate the rest by ID,
  keeping the row with the greatest text or vector and breaking ties by the greatest hash.
* Extra columns never affect the result. A column with the same name as an output column is overwritten.
* An empty input produces an empty result with the usual schema.
"""
