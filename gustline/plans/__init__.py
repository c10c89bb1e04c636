"""Job entry points that take paths and settings, write output tables, and return a run summary."""
