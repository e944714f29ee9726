"""Small statistical models that are fitted and applied with joins and aggregations."""
