"""Team ratings and other algorithms on the matchup graph."""
