"""Analysis jobs of the three domains; each query is a function of (spark, base_dir)."""
