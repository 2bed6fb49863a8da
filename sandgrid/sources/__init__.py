"""Reading and writing: landed tables, CSV, published and merged tables, versioned snapshots, named SQL tables."""
