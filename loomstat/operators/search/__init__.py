"""Nearest neighbour search over dense vectors, term search, and persisted search indexes."""
