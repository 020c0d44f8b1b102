"""Jobs that validate fetched responses and land their rows as Parquet."""
