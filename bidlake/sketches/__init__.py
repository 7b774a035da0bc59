"""Approximate aggregations based on compact, mergeable sketches, for low-latency dashboards."""
