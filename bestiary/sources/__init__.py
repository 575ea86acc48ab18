"""Raw data sources: declared schemas, readers, importers and downloads."""
