"""Reports on data quality, training data, site activity and the purchase graph."""
