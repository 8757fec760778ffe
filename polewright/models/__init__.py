"""Fit, score, save and inspect regression models of qualifying position."""
