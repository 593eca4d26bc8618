"""Preparation of text corpora for language-model training: deduplication, filtering, scoring,
tokenization, extraction and formatting, each as one operator on a DataFrame."""
