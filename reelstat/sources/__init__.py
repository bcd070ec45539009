"""Readers for the rating log, the movie catalogue and raw text drops."""
