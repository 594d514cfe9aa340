"""Models trained on calendar features."""
