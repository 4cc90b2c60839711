"""Corpus preparation for language-model training: cleaning, de-duplication, decontamination, packing and output."""
