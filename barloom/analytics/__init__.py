"""Market analytics on bars: resampling, indicators, market-wide metrics and symbol similarity."""
