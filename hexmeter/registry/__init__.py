"""Model versions, aliases, tags, training requests and the training log."""
