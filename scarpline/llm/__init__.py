"""Text corpus preprocessing for language model training.

``language``         identify languages with a model trained on the corpus
``quality``          score text quality with a supervised classifier
``near_duplicates``  group documents by the Jaccard similarity of their word shingles
``repeats``          remove duplicate passages
``decontamination``  detect verbatim or edited benchmark items in documents
``pii``              detect and redact personally identifiable information (PII)
``bpe``              encode texts to token ids and decode them
``sharding``         partition records into equal-sized shards
``search``           run maximum inner product search over vectors
``whitening``        decorrelate embeddings with exact PCA
``conversations``    repair the order of roles in conversations
``warc``             write and read seekable WARC archives
``url_filters``      filter URLs with wildcard rules

Each module provides operators that take and return DataFrames, and most also define a job that
applies them to the tables in a data directory. No other part of the library depends on this package.
"""
