"""Table schemas, readers, writers and loads between sites."""
