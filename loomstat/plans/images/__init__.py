"""Classification of small images from raw pixels or precomputed features."""
