"""End-to-end stages composed from the operators; each job takes (spark, root)."""
