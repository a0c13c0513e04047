"""Retail demand forecasts and promotion orders on Apache Spark."""
