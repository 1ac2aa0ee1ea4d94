"""Prepare text corpora for language-model training: clean, deduplicate, score, tokenize and audit them."""
