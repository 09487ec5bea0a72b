"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents and the job that
applies it to a data folder: quality scoring, ranked search, subword encoding,
near-duplicate and repeated-passage detection, secret scanning, language
identification, sequence packing, token accounting and fingerprints. Two more
compress and cluster tables of vectors.

Operators read only the id and text columns that they are told to use and
return columns of their own, so other columns of the input never clash.
"""
