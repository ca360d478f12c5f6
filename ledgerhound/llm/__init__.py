"""Text preprocessing for LLM training: classification, deduplication, decontamination, tokenization and packing.

Operators take DataFrames with an integer ``doc_id`` and a ``text`` column. They select only the columns they
need, so extra columns cannot cause name collisions. Null text is treated as empty, texts are never truncated,
and empty input produces empty output. Nothing else in the library depends on this subpackage.
"""
