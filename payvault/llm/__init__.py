"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface on DataFrames and a
``*_job(spark, data_dir)`` function that applies it to whole tables:

* ``exact_dedup``    - one document of each group of equal texts
* ``near_dedup``     - groups of near-duplicate documents
* ``secrets``        - incremental secret scan over versioned content
* ``url_rules``      - allow and block rules for page addresses
* ``decontaminate``  - benchmark passages inside documents
* ``toxicity``       - toxicity scores that see through obfuscated spelling
* ``pieces``         - SentencePiece ids with byte offsets
* ``token_store``    - token ids in compressed, checksummed blocks
* ``language_model`` - n-gram scores from a sharded, compact trie
* ``shards``         - reproducible shuffle into equal shards
"""
