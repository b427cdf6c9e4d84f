-- One row per route, however many jobs serve it.
SELECT DISTINCT from_warehouse, to_warehouse FROM routes
