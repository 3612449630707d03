"""Writers: text and JSON files, message topics and a search index."""
