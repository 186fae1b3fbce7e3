"""Silver layer: per-feed cleaning and merge rules, and the table merges that apply them."""
