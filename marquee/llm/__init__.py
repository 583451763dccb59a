"""Preparing text corpora for model training.

Each module is one operator over a DataFrame of documents (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``) or web pages (``page_id``,
``url``, ``html``), with a job ``job(spark, folder)`` that applies it to the
whole table of a data folder.

* :mod:`~marquee.llm.quality`         - subword-embedding quality classifier.
* :mod:`~marquee.llm.line_frequency`  - quality rules and cross-document lines.
* :mod:`~marquee.llm.near_duplicates` - weighted MinHash near-duplicate classes.
* :mod:`~marquee.llm.licenses`        - positional rare-word licence index.
* :mod:`~marquee.llm.secrets`         - secret spans by patterns and a CRF.
* :mod:`~marquee.llm.contamination`   - test items contained in documents.
* :mod:`~marquee.llm.repeats`         - repeated byte strings by suffix sorting.
* :mod:`~marquee.llm.main_text`       - main text of web pages.
* :mod:`~marquee.llm.toxicity`        - counterfactual-regularised classifier.
* :mod:`~marquee.llm.mixing`          - balanced sampling to target weights.
* :mod:`~marquee.llm.manifest`        - Merkle manifest with proofs by document.
* :mod:`~marquee.llm.conversations`   - cheapest repair of conversations.
* :mod:`~marquee.llm.similar_vectors` - near-duplicate embeddings by a grid order join.
"""
