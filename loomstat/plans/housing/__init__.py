"""Census block analysis: geospatial summaries, clustering, anomaly detection and house value models."""
