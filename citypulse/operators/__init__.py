"""DataFrame -> DataFrame transformations; each works on batch DataFrames, and the stateless
ones on streaming DataFrames too."""
