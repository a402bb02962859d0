"""Operators that prepare text for training language models: filtering, de-duplication,
sketching, tokenizing, packing and sharding of document, conversation and embedding tables."""
