"""Training for store matching: supervised from data steward labels, or unsupervised from candidate pairs."""
