"""Readers and writers for account data: table folders, shards, labels, id lists."""
