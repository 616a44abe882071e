"""Text preprocessing for LLM training: filtering, deduplication, decontamination, tokenization and archives."""
