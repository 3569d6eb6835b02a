"""Preparation of text corpora for language-model training.

Every module holds one operator over a table of texts: de-duplication, license
scanning, tokenisation, archives, sharding, quality and language classifiers
and benchmark decontamination.  ``queries`` applies each of them to the tables
``documents``, ``pages``, ``labels`` and ``benchmark`` of a folder.
"""
