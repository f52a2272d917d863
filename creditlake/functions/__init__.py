"""Column functions: buckets, ratios, masking and text patterns."""
