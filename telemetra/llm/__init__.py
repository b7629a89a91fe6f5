"""Preparing text for language-model training: filters, deduplication, scans and packing.

Every operator takes a table of documents and returns a table, so they chain;
``corpus_pipeline`` at the top of the repository runs five of them in order.
"""
