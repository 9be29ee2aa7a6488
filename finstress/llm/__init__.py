"""Prepare text and embeddings for language-model training: filter, deduplicate, mix, tokenize, pack and search.

The rest of the library does not depend on this package. See this package's ``README.md`` for the operators.
"""
