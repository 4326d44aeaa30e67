"""Reports built on series and trend features: audits, monitoring, forecasts and segments."""
