"""Preparing text corpora for language-model training: filters, duplicates, redaction, mixing, scoring."""
