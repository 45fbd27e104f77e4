"""Prepare text corpora for language-model training: filtering, deduplication, mixing and sharding.

Operators take a DataFrame with ``text`` and, where documented, ``doc_id`` and ``source``. Other columns
may have any name and type, but are overwritten by output columns of the same name. Texts are processed
in full regardless of length, and empty input produces an empty result with the usual output schema.
"""
