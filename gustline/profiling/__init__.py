"""Statistics for exploratory plots: correlations, box plots, densities, predictive power and prediction errors."""
