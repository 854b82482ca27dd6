"""Preparing text corpora for training language models.

Filters (quality, toxicity, language), duplicate removal (whole texts, near copies,
repeated passages), benchmark decontamination, tokenization, chat formatting and
language-model scoring. Each module holds one operator: DataFrame in, DataFrame out.
"""
