"""Sentence corpus analysis: profiling, language models, word sense disambiguation and classification."""
