"""Preparing text corpora for language-model training: tokenizing, packing,
sharding, de-duplication, language and quality filters, page extraction and
source mixing.  Nothing outside this package imports it."""
