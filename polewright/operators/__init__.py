"""DataFrame transformations for sessions, laps, results and predictions."""
