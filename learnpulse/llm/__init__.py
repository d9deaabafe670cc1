"""Preparation of text for language-model training, as Spark jobs.

Each module holds one operator: sharding, source mixing, quality rules, main
text of web pages, sequence packing, repeated passages, language
identification, near duplicates, url rules and document fingerprints.
``queries`` applies them to the ``documents`` and ``pages`` tables of a folder.
"""
