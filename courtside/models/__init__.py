"""Models trained on historical games: predictions, scoring styles and similar teams."""
