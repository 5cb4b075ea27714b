"""The staging layer: polled JSON documents flattened into typed tables."""
