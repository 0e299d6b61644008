"""Operators for preparing LLM training data from a corpus of documents and conversations.

The rest of the library does not depend on this package. Unless an operator documents otherwise, words are delimited
by ASCII whitespace, null text is treated as empty, and offsets are measured in code points. Each text is always
processed whole, so it must fit in a task's memory.
"""
