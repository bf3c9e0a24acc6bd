"""Corpus statistics, language models and lexicon lookups."""
