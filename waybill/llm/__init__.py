"""Prepare text corpora for language model training.

Nothing else in the library depends on this package. Its operators take DataFrames and the names of
their ID and text columns, and follow these conventions unless documented otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Text is never truncated, regardless of length. Empty input produces an empty result.
- ``with_*`` and ``drop_*`` functions preserve the input columns, replacing any that share a name
  with an added column. All other functions ignore columns that they don't read.
"""
