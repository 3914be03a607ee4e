"""Batch jobs that publish the layers, apply corrections and serve the dashboard."""
