"""Operators that prepare a text corpus for training language models.

This package is separate from the vessel-track library: it uses that library's general helpers, but the library never
imports it. See ``README.md`` in this directory for an overview of the operators.

Unless documented otherwise, all operators handle edge cases the same way:

* Null text is treated as an empty string, and text is never truncated.
* Every input row produces an output row. Duplicate rows get the same result, and empty input gives empty output.
* Where order matters, documents are sorted by id ascending, nulls last. Ties are broken by a hash of the text.
* Conversation turns are ordered by turn number, nulls first. Turns with a null conversation id are dropped.
* Extra input columns never affect the result, whatever their names. Output columns overwrite those with the same name.
"""
