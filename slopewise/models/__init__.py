"""Models trained on trend features, and fits that need more than sum aggregations."""
