"""Incremental table updates that rewrite only the affected period partitions."""
