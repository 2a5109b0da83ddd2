"""Preparing text for language-model training: extraction, filtering, deduplication, tokens.

Each module holds one operator from DataFrame to DataFrame and, beside it, the named
job that applies it to a folder of tables (``documents``, ``pages``, ``labels``,
``benchmark``).
"""
