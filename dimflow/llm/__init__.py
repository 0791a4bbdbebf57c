"""Training-corpus operators: deduplication, scoring, cleaning, mixing and encoding of documents."""
