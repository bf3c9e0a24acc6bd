"""Jobs for processing web pages, long documents and codebooks."""
