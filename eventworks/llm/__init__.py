"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames: near-copy joins, repeated
passages, language identification, source mixing, sharding, piece encoding,
URL templates, vector near-copies, chat snapshots and paragraph sketches.
``jobs`` applies them to whole tables of a folder.
"""
