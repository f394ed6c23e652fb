"""DataFrame transformations. Operators take and return DataFrames and are independent of input and output paths."""
