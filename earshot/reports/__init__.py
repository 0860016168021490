"""Reports on plays and catalogs, implemented as DataFrame transformations."""
