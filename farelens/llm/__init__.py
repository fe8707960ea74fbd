"""Preparing text corpora for language-model training: filter, deduplicate, shard, mix, encode."""
