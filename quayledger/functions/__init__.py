"""Column expressions shared by all jobs: strict string parsing, date arithmetic and product codes."""
