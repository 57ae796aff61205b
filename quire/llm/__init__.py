"""Preparing text corpora for language-model training: de-duplication,
language identification, tokenizing, scoring, nearest neighbours and packing.

Each module holds one operator over a table of documents (``doc_id``,
``text``) or vectors; ``queries`` applies them to the tables of a folder."""
