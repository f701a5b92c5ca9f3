"""DataFrame -> DataFrame operators: classification, cleaning, grids, metrics and identity."""
