"""Preparing text and vectors for language-model training.

Each module holds one operator with a general interface and the job that runs it
over a folder of tables: language identification, toxicity scoring, near-copy
and repeated-passage removal, fingerprints, packing, tokenising, archives and
corpus likelihood.
"""
