"""Blend sportsbook lines with baseline forecasts, then score and rank football players, on Spark."""
