"""Domain-neutral building blocks: scopes, runs, spines, top-k and shares."""
