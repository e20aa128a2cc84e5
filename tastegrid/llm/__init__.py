"""Text preprocessing operators for LLM training. The rest of tastegrid does not import them.

Input documents must have a 64-bit `doc_id` and a `text` column. Additional columns are allowed.
"""
