"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

# Column names that operators use internally or return, and that may collide with a caller's input columns.
COLLIDING_COLUMNS = (
    "key",
    "spans",
    "copy",
    "copies",
    "size",
    "label",
    "score",
    "trains",
    "group",
    "row",
    "count",
    "kept",
)
DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"
COLLIDING_COLUMNS_DDL = (
    f"{DOCUMENTS_DDL}, {', '.join(f'`{name}` string' for name in COLLIDING_COLUMNS)}"
)

SYLLABLES = {
    "aa": "ta ki mo nu ra se hi po",
    "bb": "sch ung ver lich ge ber keit äu",
    "cc": "да но ми ру ско ле ва ти",
}


def generate_text(seed: object, n_words: int, language: str = "aa") -> str:
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    return " ".join(
        f"{mark}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


_PASSAGE = generate_text("passage", 100)
EDGE_CASE_TEXTS = {
    -(2**63): "lowest id",
    -1: None,
    0: "",
    1: " \t\r\n\x0b\x0c",
    2: "one",
    3: "ONE",
    4: "Ünïcode ÜNÏCODE \u00a0no\u00a0break \u2028 😀 \x00nul \x1c\x85",
    5: "12345 !!! 6.7",
    6: "a line\na line\n\n\n \n \na line \nA line\r\n<b> | #1 $2 %3 & *",
    7: "a " * 700,
    8: "é" * 900,
    9: _PASSAGE,
    10: _PASSAGE,
    11: replace_words(_PASSAGE, 97),
    12: f"{generate_text(12, 120)}\n{_PASSAGE} {generate_text(13, 60)}",
    13: generate_text("long", 30_000),
    14: None,
    **{
        doc_id: generate_text(doc_id, 5 * doc_id, ("aa", "bb")[doc_id % 2])
        for doc_id in range(15, 30)
    },
    2**63 - 1: replace_words(_PASSAGE, 2),
}


def make_edge_case_rows() -> list[tuple]:
    """Return ``EDGE_CASE_TEXTS`` as rows with the ``COLLIDING_COLUMNS_DDL`` schema.

    Also includes an exact duplicate, two conflicting rows for an existing ID, and a row with a null ID.
    """
    texts = [
        *EDGE_CASE_TEXTS.items(),
        (9, EDGE_CASE_TEXTS[9]),
        (2, "one more, which loses"),
        (2, None),
        (None, EDGE_CASE_TEXTS[12]),
    ]
    return [
        (
            doc_id,
            text,
            None if len(text or "") < 60 else "bb" if "sch" in text else "aa",
            (None, "web", "books")[len(text or "") % 3],
            None if text is None else len(text),
            *COLLIDING_COLUMNS,
        )
        for doc_id, text in texts
    ]
