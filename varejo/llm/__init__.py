"""Corpus preparation for language-model training.

Token counts, private-data detection, mixture-controlled packing, n-gram
Jaccard joins, license scans, substring deduplication, byte-level BPE,
quality rules, document fingerprints, a compression-based quality
classifier, collocations, filter audits and word-piece encoding, all as Spark jobs over a ``documents`` table (doc_id, text, ...).
"""
