"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface; ``queries``
applies them to a folder of stored tables.
"""
