"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation on a ``documents`` table (``doc_id``,
``text`` and whatever else travels along): finding secrets, scoring quality,
removing exact and near copies, repeated passages and boilerplate lines,
removing benchmark texts, filtering addresses by dated lists, sharding and
packing. The operators take and return DataFrames; the functions that take a
session and a folder apply them to the stored tables with the settings meant
for production.

Nothing else in the library depends on this package.
"""
