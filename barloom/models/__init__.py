"""Models fitted to bars: forecasts, clusters, a market factor, regimes and outliers."""
