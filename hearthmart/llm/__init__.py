"""Text preprocessing for LLM training: filter, deduplicate, mask, mix, format and shard.

Operators take a DataFrame of documents with a string ``text`` column and, when they need to
identify documents, an integer ``doc_id``. Operators that add columns overwrite input columns of
the same name and preserve the rest. Filters return the input columns unchanged.
"""
