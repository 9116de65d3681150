"""DataFrame operators: cleaning, keys, normalisation, dimensions, facts, history, audits."""
