"""Statistical models of prices, durations, passengers and demand.

Spark reduces the trips to a fixed number of aggregates, and only those are collected to fit each
model. Fitted models score trips using plain column expressions.
"""
