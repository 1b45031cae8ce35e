"""Sources: landed tables, delivered ZIP archives and attendance workbooks."""
