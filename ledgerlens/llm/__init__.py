"""Operations that prepare large text corpora for training language models.

Each module holds one operation as ``DataFrame -> DataFrame`` functions with
their own parameters; ``jobs`` applies them to whole tables. Nothing outside
this subpackage imports it.
"""
