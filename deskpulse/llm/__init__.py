"""Training-data operators: cleaning, scoring, searching, packing and storing text corpora."""
