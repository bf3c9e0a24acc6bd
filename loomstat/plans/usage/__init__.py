"""Usage analytics for a content service: activity, experiments and the sharing network."""
