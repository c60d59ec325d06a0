"""Readers with declared schemas, the model store and table sinks."""
