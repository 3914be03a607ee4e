"""Analytical reports on valid trips, in more detail than the two Gold tables."""
