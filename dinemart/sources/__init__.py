"""Storage I/O for dumps, snapshots, staging data, warehouses and scratch space."""
