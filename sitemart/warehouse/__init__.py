"""Load a batch into a warehouse, serve it to SQL clients and record the run history."""
