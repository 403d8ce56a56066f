"""Preparation of training data for language models, as Spark jobs.

Each module holds one operator that takes DataFrames and returns one:

* ``near_duplicates`` - groups of documents with nearly the same text (``components``
  finds the groups).
* ``token_counts``    - running token totals kept current from signed changes.
* ``language_id``     - the language of every text, with rejection of unsure ones.
* ``html_text``       - the main text of web pages.
* ``piece_codec``     - SentencePiece ids of texts and back.
* ``sharding``        - one global random order, cut into equal shards.
* ``packing``         - documents packed into training sequences.
* ``inner_product``   - exact nearest vectors by inner product.
* ``neighbour_graph`` - approximate nearest vectors by cosine.
* ``repeated_lines``  - removal of passages that occur more than once.
* ``secrets``         - known formats of secrets, and strings too random to be words.
* ``spelling``        - words grouped with their likely misspellings.
* ``infilling``       - texts cut in three for learning to fill in the middle.

``queries`` applies them to the tables of a folder.
"""
