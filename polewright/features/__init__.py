"""Feature engineering from laps and results: training rows, fitted statistics and feature matrices."""
