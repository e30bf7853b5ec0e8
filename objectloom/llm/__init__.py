"""Operators for preparing text corpora: classify, filter, de-duplicate, mix and pack documents."""
