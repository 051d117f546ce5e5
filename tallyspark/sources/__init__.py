"""Raw sources: specs, table readers, file decoders and the ingestion jobs."""
