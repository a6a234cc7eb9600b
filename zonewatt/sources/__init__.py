"""Data sources and sinks: registry, web service, topic, archive, keyed table and warehouse."""
