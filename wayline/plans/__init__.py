"""Jobs over whole tables: one function per query, plus the feature-matrix pipelines."""
