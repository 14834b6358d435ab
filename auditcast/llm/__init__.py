"""Corpus preprocessing for LLM training: filtering, deduplication, redaction, tokenization and sequence packing.

Nothing else in the library depends on this package. :mod:`auditcast.llm.jobs` applies each operator to its table.
"""
