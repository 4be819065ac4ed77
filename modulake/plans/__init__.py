"""Runnable jobs. Every job takes (spark, root) where root is a folder of input tables."""
