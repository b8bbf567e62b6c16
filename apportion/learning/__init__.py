"""Models trained with joins and aggregations so that they scale with the cluster."""
