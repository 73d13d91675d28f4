"""Reports and analyses: each reads a warehouse and returns a DataFrame."""
