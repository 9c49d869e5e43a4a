"""Structured Streaming jobs over the metering feed, saved forecasts and export drops."""
