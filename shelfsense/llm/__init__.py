"""Text preprocessing operators for language model training.

All operators follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes are treated as U+FFFD.
- Texts are never split. Tasks process batches of a few megabytes, or a single text if it is larger.
- Annotation operators return each input row exactly once, including duplicates, with all its
  columns. An input column with the same name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.
- Intermediate results are checkpointed in `spark.checkpoint.dir` and survive executor loss.
"""
