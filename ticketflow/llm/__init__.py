"""Preparing text for language-model training at cluster scale.

Token counts, resharding, sequence packing, quality and toxicity scores,
language labels, exact and near duplicates, repeated passages and benchmark
leaks. Every module holds one operator over a `documents` table (doc_id, text)
and a job that applies it to such a table in a folder.
"""
