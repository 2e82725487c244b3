"""Preparation of text corpora for language models: filters, de-duplication, mixing, tokens and scores."""
