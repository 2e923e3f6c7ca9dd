"""Operations for preparing text corpora: scoring, cleaning, matching, packing.

Every operator takes DataFrames and returns DataFrames. Texts are never cut
short: long ones are worked through piece by piece.
"""
