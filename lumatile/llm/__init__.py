"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames and follows these conventions:

* Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD.
* Texts are never truncated. An empty input produces an empty output.
* Columns that an operator does not read have no effect on it. An added column replaces any input
  column of the same name.
"""
