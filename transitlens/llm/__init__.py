"""Preparing text corpora for language-model training: filtering, de-duplication, scanning, tokenizing, packing, scoring."""
