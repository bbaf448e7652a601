"""DataFrame operators: splitting, popularity, ranking evaluation, factorisation,
diagnostics, embeddings and sketches."""
