"""Preparing text corpora for training language models.

One module per operation.  Every module offers a general DataFrame operator and
a job ``(spark, data_dir)`` that applies it to the whole ``documents`` table:

* ``language_id``       -- language of a text (string kernels, ridge regression)
* ``secrets``           -- credentials in texts (trigram index, then the patterns)
* ``near_duplicates``   -- groups of nearly equal documents (MinHash)
* ``licenses``          -- license notices (exact set-similarity join)
* ``quality``           -- texts unlike their language (distribution divergence)
* ``toxicity``          -- toxic texts (FTRL-proximal logistic regression)
* ``token_counts``      -- token counts that follow edits (segment trees)
* ``decontamination``   -- benchmark items inside documents (MinHash containment)
* ``packing``           -- token sequences of a fixed length (non-negative least squares)
* ``sharding``          -- shards below a byte limit (extendible hashing)
* ``quality_classifier`` -- learned quality scores (logistic regression over hashed n-grams)
* ``conversation_trie`` -- shared beginnings of conversations (truncation peeling)
* ``collocations``      -- phrases that hold together (weighted acyclic automata)
"""
