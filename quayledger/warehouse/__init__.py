"""Raw tables, staged views, and the fact, summary and dimension tables derived from them."""
