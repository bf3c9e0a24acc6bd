"""Training data preparation for language models: filtering, deduplication, decontamination and mixing.

The operators accept any DataFrame with an id column and a text column, and share these conventions:

* Null text is treated as an empty string, and texts of any length are processed without truncation.
* Empty input produces an empty result with the usual schema.
* Duplicate rows and null ids are allowed. A row is identified by its id and ``text_hash``, a hash of its text, and
  every row gets a result.
* Other columns are passed through unchanged regardless of their names, unless an output column of the same name
  overwrites them.

``loomstat.llm.jobs`` runs the operators on a directory of tables. Nothing else in the library depends on this package.
"""
