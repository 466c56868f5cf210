"""Prepare text corpora for language model training. Nothing else in Landfall imports this."""
