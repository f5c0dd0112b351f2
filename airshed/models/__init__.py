"""Forecasts and fitted models. Spark aggregates the readings so solver inputs stay bounded."""
