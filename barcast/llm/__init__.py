"""Training-data preparation: operators that clean, filter, deduplicate and encode text corpora."""
