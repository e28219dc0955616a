"""Statistical models and forecasts.

Per-series models are fitted locally within each series' partition. Global models are fitted from
distributed aggregates or with Spark ML.
"""
