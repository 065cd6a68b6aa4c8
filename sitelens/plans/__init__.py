"""Jobs over a data folder, each a function of (spark, data folder, parameters)."""
