"""Models that are trained on flows, saved, and applied to new traffic."""
