"""Text jobs over a document corpus: scoring, filtering, deduplication, extraction and mixing."""
