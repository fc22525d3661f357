"""Writers: the import file, the HTML review page and target tables."""
