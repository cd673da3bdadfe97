"""Payment analyses. Each takes DataFrames and returns one without writing permanent data."""
