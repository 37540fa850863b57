"""Reusable table operations: sinks and catalog commands, bulk loads with schema merging, graph ranking."""
