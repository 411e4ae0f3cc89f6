"""Training-data preparation: filtering, deduplication, scoring, tokenising, packing and search of document corpora."""
