"""Jobs that prepare text corpora for training language models.

Each module is one operator with its own general interface; ``queries`` applies
them to whole tables of a folder.
"""
