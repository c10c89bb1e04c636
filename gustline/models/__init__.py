"""The power model, its validation, and the tree ensembles used to rank its features."""
