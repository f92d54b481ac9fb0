"""Preparing text and vectors for language-model training: de-duplication, language
identification, extraction, mixing, packing, sharding and nearest-neighbour search.

Every operator takes and returns DataFrames; ``ratelens.llm.queries`` applies them to whole
tables. Intermediate tables go to the session's shared folder (``spark.checkpoint.dir``).
"""
