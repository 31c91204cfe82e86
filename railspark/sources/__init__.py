"""Data sources and sinks: schemas, snapshots, event logs, map files, the store and the catalog."""
