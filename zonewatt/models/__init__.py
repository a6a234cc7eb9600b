"""Models trained on the cluster from readings and snapshots."""
