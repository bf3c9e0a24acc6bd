"""Content recommender pipelines that turn the interaction log into per-user recommendations."""
