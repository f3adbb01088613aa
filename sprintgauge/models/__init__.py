"""Predictive models trained on the snapshot history with Spark and evaluated on held-out data."""
