"""Named jobs: each takes (spark, warehouse folder) and returns a DataFrame."""
