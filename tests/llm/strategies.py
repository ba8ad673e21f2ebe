"""Hypothesis strategies for tokenizer edge cases: whitespace, diacritics, case and contractions."""

from __future__ import annotations

from hypothesis import strategies as st

_TEXT_FRAGMENTS = [
    *"   \n\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\u200b\u0301\x00'.1²Σİé漢😀"
]
_TEXT_FRAGMENTS += [
    "'s",
    "'LL",
    "the",
    "Tokenisation",
    "<|endoftext|>",
    "2025",
    "«",
    ",",
    "?!",
]
_TEXT_FRAGMENTS += ["\u1100\u1161", "ΟΔΟΣ"]

edge_case_texts = st.lists(
    st.lists(
        st.sampled_from(_TEXT_FRAGMENTS)
        | st.characters(exclude_categories=["Cs", "Cn"])
    ).map("".join),
    max_size=5,
)
