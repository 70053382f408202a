"""Prepare text for training language models: filter, deduplicate, mix, format and tokenise it."""
