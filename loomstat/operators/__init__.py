"""Table operators: plain functions from DataFrames to DataFrames, which compose with ``DataFrame.transform``."""
