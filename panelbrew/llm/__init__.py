"""Operators that prepare text corpora for language-model training, as Spark jobs.

Each module holds one operator with its general interface and, where its job reads the
``documents`` table, the job itself: a function of ``(spark, base_dir)``.
"""
