"""Composite study stages and the runnable jobs built on them."""
