"""Prepare text corpora for training language models: filter, deduplicate, score, mix and pack.

The operators take a DataFrame of documents with a BIGINT `doc_id` and a STRING `text`. Unless
documented otherwise:

- null text is treated as an empty string, and long texts are never truncated;
- extra columns, regardless of name, are ignored by reports and passed through unchanged by filters;
- rows with a null or duplicate doc_id are processed normally, and each produces its own output row;
- empty input produces an empty result with the usual schema.

Intermediate tables are written under spark.checkpoint.dir, so jobs survive executor loss.
"""
