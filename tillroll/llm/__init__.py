"""Preparing documents for language-model training: scoring, cleaning, near-duplicate
removal, source mixing, token counts and packing, plus vector search. Each module holds one
operation; ``jobs`` applies them to a folder of tables."""
