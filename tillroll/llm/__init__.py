"""Operators for preparing text corpora: de-duplication, quality and toxicity
filters, secret scanning, source mixing, tokenisation and language-model scores.

Every operator takes a DataFrame with ``doc_id`` and ``text`` (and ``source`` where
sources matter), reads whole texts and returns a DataFrame.  NULL texts count as
empty.  Columns it does not need are ignored, whatever their names.
"""
