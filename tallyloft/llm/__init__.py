"""Text corpus preprocessing for LLM training. Nothing else in the library imports this package.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Every operator first
selects the columns it needs, so additional columns may have any name.
"""
