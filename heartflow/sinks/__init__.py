"""Sinks: transports for alerts and pushes, delivery logs and keyed tables."""
