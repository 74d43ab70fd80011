"""Operators for preparing text collections that train language models.

Each module holds one operator: archive records, tokenizer encoding, quality and
language classifiers, secret scans, an n-gram language model, fingerprints,
main-text extraction, decontamination and near-duplicate grouping. The modules
take and return DataFrames; ``jobs`` applies them to a folder of tables.
"""
