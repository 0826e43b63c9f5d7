"""Raw feed schemas, readers and layer writers."""
