"""Preparing training text for language models: filters, tokens, extraction,
sharding, personal data, near-duplicate search, quality, packing, chat trees.

Nothing outside this package imports it. ``queries`` applies each operator to
a folder of tables.
"""
