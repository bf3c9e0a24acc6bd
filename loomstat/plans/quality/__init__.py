"""Loading, profiling, comparing and cleaning datasets."""
