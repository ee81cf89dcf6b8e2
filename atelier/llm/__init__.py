"""Jobs that prepare text corpora for training language models: scoring, deduplication, mixing, output."""
