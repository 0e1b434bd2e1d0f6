"""Operators that turn a raw text corpus into training data.

Each module holds one operator, with its own general interface, and the job
that applies it to the tables of one data set:

* ``bpe``            byte-pair encoding and decoding
* ``decontaminate``  passages of evaluation sets inside documents
* ``repeats``        word sequences that occurred earlier in the corpus
* ``preference``     chosen and rejected conversations as training pairs
* ``simhash``        near copies by fingerprint distance
* ``language``       language identification
* ``url_filter``     page filtering by host and path template
* ``pii``            personal data by format and by learned context
* ``exact_dedup``    equal texts by their lists of chunks
* ``toxicity``       toxic documents by weak supervision
* ``similar_sets``   documents whose sets of word shingles overlap almost wholly
* ``periodic``       runs of words that repeat with a fixed period
* ``manifest``       one digest for a data set, and proofs for its rows

Nothing else in the library imports this package.
"""
