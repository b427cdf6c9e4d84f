"""Text preprocessing for language model training: filtering, deduplication, decontamination and tokenization.

Operators take a DataFrame with a `text` column and, if they compare documents, an integer `doc_id`. Unless
documented otherwise, an operator returns every input row, including duplicates, with its output columns added. An
input column with the same name as an output column is overwritten; all others pass through unchanged, regardless of
their names or null values. Empty input produces empty output. Texts are always processed whole, so task memory
scales with the longest text.
"""
