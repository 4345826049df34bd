"""Models trained on sportsbook lines, baseline projections, draft positions and season results."""
