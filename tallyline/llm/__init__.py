"""Jobs that prepare text collections for language-model training: filtering, joining, packing, search."""
