"""Two-stage MLlib claim model: predict whether a claim occurs next week, then predict its type."""
