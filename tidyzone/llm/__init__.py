"""Operators that prepare text corpora for language-model training.

Each module is one operator: language identification, toxicity, near-duplicates, benchmark
decontamination, fingerprints, URL filters, suffix-tree scoring, chat formatting, token
files and sequence packing.  ``queries`` applies them to a folder of tables.
"""
