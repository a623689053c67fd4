"""Prepare a text corpus for language model training: score, filter, deduplicate, pack and shard.

Operators take DataFrames and select only the columns they need, so extra columns never cause name collisions.
Null text is treated as an empty string, texts are processed in full, and empty input produces an empty
result with the usual output schema.
"""
