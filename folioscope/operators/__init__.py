"""Report transformations, grouped by subject. All take and return DataFrames
and trigger no action."""
