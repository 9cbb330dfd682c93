"""Readers and writers: matrices, feature maps, sample and label tables."""
