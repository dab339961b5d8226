"""DataFrame -> DataFrame operators: cleaning, indicators, reports, screens,
resampling, correlation and approximate statistics."""
